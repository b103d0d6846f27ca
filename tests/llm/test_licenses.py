import hashlib
import re
import textwrap

from rosterlens.llm import queries
from rosterlens.llm.license_texts import FULL_TEXTS
from rosterlens.llm.licenses import find_licenses
from rosterlens.sources.tables import create_local_df
from tests.llm.corpora import distinct_documents, documents
from tests.support import assert_same_rows

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
}


def squeezed(text):
    return re.sub(r"[\W_]", "", text.lower())


def test_stated_licenses_matches_only_notice_lines(spark, corpus):
    folder, rows = corpus
    id_by_notice = {
        squeezed(notice): license_id for notice, license_id in NOTICES.items()
    }
    expected = [
        (
            doc_id,
            sorted(
                {
                    id_by_notice[line]
                    for line in map(squeezed, text.split("\n"))
                    if line in id_by_notice
                }
            ),
        )
        for doc_id, text in distinct_documents(rows)
    ]
    assert_same_rows(
        queries.stated_licenses(spark, folder).select("doc_id", "licenses"), expected
    )


def test_matching_ignores_formatting_copyright_holders_and_spelling_but_not_wording(
    spark,
):
    # The copyright holders are fictitious.
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    cases = [
        (
            "The MIT Licence\n\nCopyright (c) 2021 A. Nobody\n\n"
            + mit.replace("above ", "above\n"),
            ["MIT"],
            True,
        ),
        (
            textwrap.indent(textwrap.fill(mit.upper(), 40), " * ").replace(
                "\n", "\r\n"
            ),
            ["MIT"],
            True,
        ),
        (
            "# © 1999 Example Ltd\n# All rights reserved.\n"
            + bsd.replace(" holder", "\nowner"),
            ["BSD-3-Clause"],
            True,
        ),
        (mit.replace("free of charge", "for a fee"), [], False),
        (
            f"Some code.\n\n{FULL_TEXTS['MPL-2.0']}\nSPDX-License-Identifier: ISC\nMore.",
            ["ISC", "MPL-2.0"],
            False,
        ),
        ("This is not released under the MIT License.", [], False),
    ]
    actual_df = find_licenses(
        documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    ).drop("canonical_sha256")
    assert_same_rows(actual_df, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_handles_custom_catalogue_and_empty_input(spark):
    entries = [
        ("Own", "Do & share!"),
        ("Own", "Do & share!"),
        ("Twin", "do and share"),
        ("Blank", "--"),
        (None, "x"),
    ]
    catalogue_df = create_local_df(
        spark, [*entries, ("Null", None)], "license_id string, text string"
    )
    rows = [(None, "DO AND SHARE"), (2, None), (2, ""), (3, "x")]
    digests = [hashlib.sha256(text).hexdigest() for text in (b"doandshare", b"", b"x")]
    expected = [
        (None, digests[0], ["Own", "Twin"], True),
        (2, digests[1], [], False),
        (3, digests[2], [], False),
    ]
    assert_same_rows(find_licenses(documents(spark, rows), catalogue_df), expected)
    assert find_licenses(documents(spark, []), catalogue_df).collect() == []
