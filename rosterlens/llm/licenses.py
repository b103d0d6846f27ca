"""Detect licences by hashing their canonical form, based on the SPDX matching guidelines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from rosterlens.llm.columns import bind
from rosterlens.llm.documents import KEY_COLUMNS, select_keyed_documents
from rosterlens.llm.license_texts import known_texts
from rosterlens.operators.joins import broadcast_if_small
from rosterlens.sources.tables import create_local_df
from rosterlens.workspace import materialize

# Maps spelling variants to their canonical form. Applied after whitespace has been removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}
# Matches a copyright line and an optional "all rights reserved" line below it. Does not match a licence clause that
# happens to wrap just before the word "copyright".
COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n]{0,40}?(?:copyright:?\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4})[^\n]{0,200}$"
    r"(?:\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+$)?"
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with a ``license_id`` and ``text`` for each known variant."""
    return create_local_df(spark, known_texts(), "license_id string, text string")


def find_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id``, ``canonical_sha256`` and sorted array of detected ``licenses``.

    The canonical form of a text is its lowercased letters and digits, with copyright lines removed and spelling
    variants normalized. The full text is looked up in ``catalogue`` (``license_id``, ``text``), which defaults to
    :func:`known_licenses`; ``is_license_text`` is true if it matches. Each whole paragraph and line is also looked up,
    which detects notices such as an article footer. Matching is exact: a single changed word prevents a match.

    Duplicate rows produce one result. A null or empty text has the digest of the empty string and no licence. Catalogue
    entries without an id, or without a letter or digit, are ignored, and entries sharing a canonical form all match.
    Long texts are hashed without truncation. Other columns are ignored, and empty input gives empty output.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    lookup = catalogue.select(
        "license_id",
        _remove_newlines(_normalize_license_text(col("text"))).alias("unit"),
    ).dropna()
    lookup = materialize(
        lookup.filter(col("unit") != "")
        .select("license_id", _digest().alias("digest"))
        .distinct()
    )

    segments = posexplode(
        bind(_normalize_license_text(col("text")), _candidate_segments)
    ).alias("unit_no", "unit")
    digests = (
        select_keyed_documents(docs)
        .select(*KEY_COLUMNS, "doc_id", segments)
        .withColumn("digest", _digest())
        .drop("unit")
    )
    is_full_text = col("unit_no") == 0
    return (
        digests.join(broadcast_if_small(lookup), "digest", "left")
        .filter(is_full_text | isnotnull("license_id"))
        .groupBy(*KEY_COLUMNS, "doc_id")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
            sort_array(collect_set("license_id")).alias("licenses"),
            bool_or(is_full_text & isnotnull("license_id")).alias("is_license_text"),
        )
        .drop(*KEY_COLUMNS)
    )


def _normalize_license_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines, and keep only letters, digits, ampersands and newlines."""
    return regexp_replace(
        regexp_replace(lower(text), COPYRIGHT_LINE_PATTERN, ""),
        r"[^\p{L}\p{N}&\n]+",
        "",
    )


def _remove_newlines(text: Column) -> Column:
    return replace(text, lit("\n"), lit(""))


def _candidate_segments(text: Column) -> Column:
    """Return the full text followed by its paragraphs and lines, deduplicated."""
    paragraphs = transform(split(text, "\n\n"), _remove_newlines)
    return array_distinct(
        concat(array(_remove_newlines(text)), paragraphs, split(text, "\n"))
    )


def _digest() -> Column:
    segment = col("unit")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        segment = replace(segment, lit(variant), lit(canonical))
    return sha2(segment, 256)
