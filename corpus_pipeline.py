"""Five-stage pipeline that turns raw documents into a training mix. Each stage consumes the previous stage's output.

The data folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Every stage except the last preserves its
input columns. Null or empty texts are never flagged as toxic, near-duplicate, contaminated or containing secrets, so
they reach the mixing stage, which excludes them. Duplicate rows of a document are kept or dropped together, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rosterlens.llm.contamination import drop_contaminated
from rosterlens.llm.jaccard_join import drop_near_duplicates
from rosterlens.llm.mixing import apply_mix
from rosterlens.llm.queries import severity_model, standard_mix
from rosterlens.llm.secret_scan import redact_secrets
from rosterlens.llm.toxicity import drop_toxic
from rosterlens.sources.tables import read_table
from rosterlens.workspace import materialize, scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the severity model on the labelled documents and drop documents classified as toxic."""
    return drop_toxic(docs, severity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the standard mix, with its ``epoch`` and ``word_offset``."""
    return apply_mix(docs, standard_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as persist_result:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
