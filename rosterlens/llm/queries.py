"""Run the corpus operators with default settings on the tables in a data directory.

Input tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from rosterlens.llm import mixing, toxicity
from rosterlens.llm.contamination import find_leaks
from rosterlens.llm.documents import KEY_COLUMNS
from rosterlens.llm.jaccard_join import similarity_classes
from rosterlens.llm.licenses import find_licenses
from rosterlens.llm.line_frequency import evaluate_quality
from rosterlens.llm.secret_scan import GENERIC_RULES, find_secrets
from rosterlens.llm.sentence_dedup import remove_repeated_sentences
from rosterlens.llm.suffix_dedup import remove_repeated_bytes
from rosterlens.sources.tables import read_table

# Weights assigned to sources round-robin, in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def severity_model(docs: DataFrame, data_dir: str) -> toxicity.SeverityModel:
    """Fit a three-class model (harmless, toxic, severe) on ``docs`` using the binary labels in ``data_dir``."""
    labels = read_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return toxicity.fit_severity(docs, labels, split_toxic=True)


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix using :data:`SOURCE_WEIGHTS`, with the corpus word count as budget and at most three epochs."""
    return mixing.plan_mix(docs, mixing.cycling_weights(docs, SOURCE_WEIGHTS))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop(*KEY_COLUMNS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's generic secret spans, plus all its spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 2) and toxicity flag."""
    docs = _read_documents(spark, data_dir)
    return toxicity.score_severity(docs, severity_model(docs, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's size and target."""
    return mixing.sampled_word_counts(standard_mix(_read_documents(spark, data_dir)))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal statistics and ``kept`` flag."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a digest of the remainder."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at 90% Jaccard similarity on three-word shingles."""
    return similarity_classes(
        _read_documents(spark, data_dir), width=3, percent=90, count_links=True
    ).drop(*KEY_COLUMNS)


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans (typically three or more sentences), keeping the first occurrence."""
    return remove_repeated_sentences(_read_documents(spark, data_dir))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences matching its full text or any of its lines."""
    return find_licenses(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
