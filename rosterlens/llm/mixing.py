"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is (cumulative words in
its queue, including its own) / (the source's target). Selecting documents in finish time order samples every source
at its target rate, both in the full mix and in every prefix of it.

Only IDs and sizes are sorted. Running totals are computed over range partitions to avoid processing an entire source
in a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    xxhash64,
)

from rosterlens.llm.columns import words
from rosterlens.llm.documents import KEY_COLUMNS, select_keyed_documents, row_struct
from rosterlens.operators.joins import broadcast_if_small
from rosterlens.operators.positions import number_rows, running_totals
from rosterlens.workspace import materialize, scratch

MAX_EPOCHS = 3
_DOCUMENT_KEY = [*KEY_COLUMNS, "origin"]


class MixPlan(NamedTuple):
    """Sampling plan for a data mix.

    ``documents`` holds each document's ``size``, plus the ``source_size`` and ``target`` of its source. ``picks`` has
    one row each time a document is sampled, with its zero-based ``epoch`` and starting ``word_offset`` in the mix.
    """

    documents: DataFrame
    picks: DataFrame


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order of name with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), "rank", [asc_nulls_last("source")], start=0
    )
    return sources.select(
        "source", lit(list(cycle))[col("rank") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget_share`` of the words in ``docs`` across sources by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_epochs`` times the source size, and any excess is redistributed to the other sources
    by weight. The mix stops before the first document that would exceed the budget, so each source falls short of its
    target by less than one document. The result is deterministic for a given input and seed, regardless of
    partitioning.

    Null is treated as its own source. Sources without a positive weight are not sampled; if a source has multiple
    weights, the maximum is used. Documents with no words are never sampled, and duplicate rows count once. Ties in
    finish time are broken by source. Documents are never split or truncated. Extra columns are ignored, and empty
    input yields an empty mix.
    """
    doc_sizes = select_keyed_documents(docs, _null_safe_source_key()).select(
        *_DOCUMENT_KEY, "doc_id", size(words(col("text"))).cast("long").alias("size")
    )
    with scratch(docs.sparkSession) as materialize_result:
        doc_sizes = materialize(doc_sizes.distinct())
        sources = materialize(_aggregate_sources(doc_sizes, weights))
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        documents = materialize_result(
            doc_sizes.join(
                broadcast_if_small(_with_targets(sources, budget, max_epochs)), "origin"
            )
        )
        schedule = running_totals(
            _finish_times(documents, max_epochs, seed),
            ["size"],
            ["finish", "origin"],
            [],
        )
        samples = schedule.filter(col("size_before") + col("size") <= budget)
        return MixPlan(
            documents,
            materialize_result(
                samples.select(
                    *_DOCUMENT_KEY, "epoch", col("size_before").alias("word_offset")
                )
            ),
        )


def sampled_word_counts(plan: MixPlan) -> DataFrame:
    """Return words sampled (``taken``) per ``doc_id``, with ``size``, ``source_size``, ``target`` and ``source``."""
    sample_counts = plan.picks.groupBy(*_DOCUMENT_KEY).count()
    sampled_words = col("size") * coalesce("count", lit(0))
    return plan.documents.join(sample_counts, _DOCUMENT_KEY, "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "origin.source",
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return a row of ``docs`` per sample, adding ``epoch`` and ``word_offset``. Sort by the latter for the mix order.

    Existing columns with those names are overwritten. Duplicate rows in ``docs`` are preserved for each sample.
    """
    sampled_docs = select_keyed_documents(
        docs, _null_safe_source_key(), row_struct()
    ).join(broadcast_if_small(plan.picks), _DOCUMENT_KEY)
    row = (
        col("row")
        .withField("epoch", col("epoch"))
        .withField("word_offset", col("word_offset"))
    )
    return sampled_docs.select(row.alias("row")).select("row.*")


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weights = (
        weights.select(_null_safe_source_key(), "weight")
        .groupBy("origin")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    return sources.withColumn("weight", greatest("weight", lit(0.0)))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` per source, solving for the words per unit weight at which capped targets sum to the budget.

    Sources saturate in order of cap / weight. Capping any prefix of that order and distributing the remaining budget
    gives a lower bound on the true rate. The bound is exact for the correct prefix, so the maximum is used.
    """
    cap = col("source_size") * max_epochs
    weighted = sources.filter(col("weight") > 0).withColumns(
        {"cap": cap, "full_at": cap / col("weight")}
    )
    cumulative = running_totals(weighted, ["cap", "weight"], ["full_at", "origin"], [])
    candidate_rate = try_divide(
        budget - col("cap_before"), col("weight_total") - col("weight_before")
    )
    rate = cumulative.agg(F.max(candidate_rate)).first()[0] or 0.0
    return sources.select(
        "origin",
        "source_size",
        least(cap.cast("double"), rate * col("weight")).alias("target"),
    )


def _finish_times(documents: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    last_epoch = least(
        floor(col("target") / col("source_size")), lit(max_epochs - 1)
    ).cast("int")
    queued = (
        documents.filter((col("size") > 0) & (col("target") > 0))
        .select(
            *_DOCUMENT_KEY,
            "size",
            "target",
            explode(sequence(lit(0), last_epoch)).alias("epoch")
        )
        .withColumn("lot", xxhash64(lit(seed), "epoch", *KEY_COLUMNS))
    )
    queued = running_totals(
        queued, ["size"], ["epoch", "lot", *KEY_COLUMNS], ["origin"]
    )
    finish_time = (col("size_before") + col("size")) / col("target")
    return queued.select(*_DOCUMENT_KEY, "epoch", "size", finish_time.alias("finish"))
