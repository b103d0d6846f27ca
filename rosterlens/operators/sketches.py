"""Approximate aggregations in fixed memory. Tasks build sketches, and only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# 2^15 HyperLogLog registers give a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# Tracking this many values keeps the error of every count within 0.035% of the row count.
MAX_ITEMS_TRACKED = 10_000
MIN_SUPPORTED_SHARE = 0.001
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Number of quantile steps at which rows with tied scores can be split.
TIE_STEPS = 1_000
# Per-task sketches are first merged into this many groups, so no single task receives them all for a large table.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def approx_profile(df: DataFrame) -> DataFrame:
    """Profile every column in one pass: exact ``row_count`` and ``missing``, and estimated ``approx_distinct``."""

    def build_sketch(name: str) -> Column:
        # Hashing gives the sketch a single input type and prevents it from ignoring empty strings.
        hashed = when(isnotnull(name), xxhash64(name))
        return struct(
            count(name).alias("present"),
            hll_sketch_agg(hashed, HLL_LG_CONFIG_K).alias("values"),
        )

    def summarize_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum("_rows")).alias("row_count"),
            zeroifnull(F.sum(col("_rows") - col(name)["present"])).alias("missing"),
            hll_sketch_estimate(hll_union_agg(col(name)["values"])).alias(
                "approx_distinct"
            ),
        )

    return (
        df.groupBy(_merge_group())
        .agg(
            count("*").alias("_rows"),
            *(build_sketch(name).alias(name) for name in df.columns),
        )
        .agg(array(*map(summarize_column, df.columns)).alias("columns"))
        .select(inline("columns"))
    )


def approx_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the non-null values whose estimated frequency is at least ``min_share`` of the non-null rows.

    The result has at most ``2 / min_share`` rows, with ``approx_count`` and the exact ``total_rows``.
    """
    if not MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must lie between {MIN_SUPPORTED_SHARE} and 1")
    return (
        df.dropna(subset=[column])
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(`{column}`, {MAX_ITEMS_TRACKED}) AS sketch"),
            expr("count(*) AS rows"),
        )
        # Without a grouping key, an empty partition would emit an empty sketch, which Spark cannot serialise.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_ITEMS_TRACKED}) AS sketch"),
            expr("sum(rows) AS total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "total_rows",
        )
        .toDF(column, "approx_count", "total_rows")
        .filter(col("approx_count") >= col("total_rows") * min_share)
    )


def approx_quantile_cuts(
    df: DataFrame, features: Sequence[str], num_buckets: int = 20
) -> DataFrame:
    """Return ``num_buckets - 1`` approximate quantiles of each non-empty feature, taken from its observed values."""
    quantiles = [cut_no / num_buckets for cut_no in range(1, num_buckets)]
    sketches = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), quantiles, QUANTILE_ACCURACY
            ).alias("cuts"),
        )
        for name in features
    ]
    return (
        df.agg(array(*sketches).alias("features"))
        .select(inline("features"))
        .select("feature", "value_count", posexplode("cuts").alias("index", "cut"))
        .selectExpr("feature", "index + 1 AS cut_no", "value_count", "cut")
    )


def approx_rank(
    df: DataFrame, score_col: str, tie_breaker_col: str, num_buckets: int = 5
) -> Column:
    """Return each row's approximate 0-based quantile bucket, by descending score, then ascending numeric tie-breaker.

    Uses two scans and no sort. The first finds the score at each boundary. Many rows may share that score,
    so the second counts them and sketches their tie-breakers to split them at the boundary.
    """
    score = col(score_col)
    tie_breaker = col(tie_breaker_col)
    quantiles = [1 - rank / num_buckets for rank in range(1, num_buckets)]
    row_count, edges = df.agg(
        count("*"), percentile_approx(score, quantiles, QUANTILE_ACCURACY)
    ).first()
    if not edges:
        return lit(0)

    tie_quantiles = expr(
        f"array({', '.join(f'{step / TIE_STEPS}D' for step in range(TIE_STEPS + 1))})"
    )
    edge_stats = df.agg(
        *(
            struct(
                count_if(score > edge),
                count_if(score == edge),
                percentile_approx(
                    when(score == edge, tie_breaker), tie_quantiles, QUANTILE_ACCURACY
                ),
            )
            for edge in edges
        )
    ).first()

    rank = lit(0)
    for boundary, (edge, (higher_count, tied_count, tie_values)) in enumerate(
        zip(edges, edge_stats), start=1
    ):
        share_before = min(
            max((boundary * row_count / num_buckets - higher_count) / tied_count, 0), 1
        )
        tie_cutoff = tie_values[round(share_before * TIE_STEPS)]
        rank += ((score < edge) | ((score == edge) & (tie_breaker > tie_cutoff))).cast(
            "int"
        )
    return rank
