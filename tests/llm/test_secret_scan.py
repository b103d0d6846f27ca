import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.llm import queries
from rosterlens.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    trigram_index,
)
from rosterlens.llm.trigram_queries import trigram_query
from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import assert_same_rows

# All credentials in this file are synthetic test data.
ACCESS = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2
SECRET_KEYWORDS = ("token", "PassWord", "API_key", "apikey")
FRAGMENTS = (
    *SECRET_KEYWORDS,
    "=",
    " : ",
    '"',
    "'",
    "abc",
    "İ😀é ",
    "\n",
    "AKIA",
    ACCESS,
    HEX,
)
REFERENCE_RULES = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def brute_force_secret_scan(doc_id, text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in matches)
    return (
        doc_id,
        *(spans.count(rule[0]) for rule in REFERENCE_RULES),
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )


def passes_trigram_filter(pattern, text):
    clauses = trigram_query(pattern)
    return all(
        any(
            all(trigram in text.lower() for trigram in alternative)
            for alternative in clause
        )
        for clause in clauses
    )


def test_spans_match_brute_force_scan(spark, tmp_path):
    rng = random.Random(3)
    rows = [row[:2] for row in generate_edge_case_rows()]
    rows += [
        (rng.randint(-(2**63), 2**63 - 1), "".join(rng.choices(FRAGMENTS, k=25)))
        for _ in range(300)
    ]
    rows += [
        (1, "token=token: abcdefg"),
        (None, ACCESS),
        (5, f"é {HEX} " * 20_000),
        (6, "x" * 65_534 + ACCESS),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)),
        [brute_force_secret_scan(*row) for row in rows],
    )


def test_detects_known_secret_formats(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "stripe": "sk_live_" + "x" * 16,
        "google": "AIza" + "x" * 35,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_login": "://me:madeup@",
    }
    result_df = find_secrets(
        documents(
            spark, [(i, f"see {text} here") for i, text in enumerate(secrets.values())]
        )
    )
    expected = [[(kind, 4, 4 + len(text))] for kind, text in secrets.items()]
    assert [
        list(map(tuple, row.secrets)) for row in result_df.orderBy("doc_id").collect()
    ] == expected


def test_scans_only_index_candidates_unless_rule_has_no_trigrams(spark):
    docs_df = documents(spark, [(1, f"{ACCESS} {HEX}"), (2, f"{ACCESS} {HEX}")])
    result_df = find_secrets(
        docs_df, index=trigram_index(docs_df.filter("doc_id = 1"))
    ).select("doc_id", "secrets.kind")
    assert_same_rows(result_df, [(1, ["access", "hex"]), (2, ["hex"])])
    assert [rule.kind for rule in RULES if not trigram_query(rule.pattern)] == ["hex"]
    assert find_secrets(
        docs_df, [SecretRule("capitals", r"\p{Lu}{4}")]
    ).first().secrets[0] == ("capitals", 0, 4)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, f"é token={HEX}X and 😀 {ACCESS}"),
        (2, None),
        (3, ""),
        (None, "plain"),
        (4, HEX),
        (4, HEX),
    ]
    expected = [
        (1, "é # and 😀 #"),
        (2, None),
        (3, ""),
        (None, "plain"),
        (4, "#"),
        (4, "#"),
    ]
    assert_same_rows(
        redact_secrets(documents(spark, rows), marker="#"),
        documents(spark, expected).collect(),
    )
    assert redact_secrets(documents(spark, [])).count() == 0


PATTERNS = [
    r"ab(cd|e+f)?gh",
    r"(abc.*x|def+)y[0-2]z{2,3}",
    r"a[^b]cde\b|xyz",
    r"(?:key){0,5}val",
    r"x(ab|)(c d)+é123",
]


@pytest.mark.parametrize("pattern", PATTERNS + [RULES[0].pattern])
@settings(max_examples=40, deadline=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    alphabet = st.characters(max_codepoint=255)
    assert passes_trigram_filter(
        pattern, data.draw(st.from_regex(pattern, alphabet=alphabet))
    )


def test_trigram_query_rejects_texts_missing_trigrams_and_is_empty_for_unsupported_syntax():
    assert not passes_trigram_filter(RULES[0].pattern, "a pass word, a toke and an api")
    assert not passes_trigram_filter(r"(abc.*x|defg+)y", "ab de")
    assert (
        trigram_query(r"abc[d[ef]]ghi")
        == trigram_query(r"abc[d-f&&e]")
        == trigram_query(r"\Qa.b\E")
        == []
    )
