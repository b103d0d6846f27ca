"""Reduce numeric features to a few ordered pre-bins, whose edges are the candidate split points for binning.

Both methods are exact. They take ``employees`` and ``leavers`` per ``feature`` and value (``level``), and
return the same counts per ``prebin``, along with its minimum value (``lowest``).
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, when

from rosterlens.operators.positions import running_totals
from rosterlens.sources.tables import create_local_df
from rosterlens.workspace import materialize

NULL_BIN = -1

# A tree leaf is a range of a feature's sorted rows, stored as the cumulative counts at its start and stop.
_LEAF_SCHEMA = "feature string, start bigint, start_leavers bigint, stop bigint, stop_leavers bigint"


def quantile_prebins(counts: DataFrame, prebins: int) -> DataFrame:
    """Build quantile pre-bins that start at the values in sorted positions ``ceil(j * n / prebins)``."""
    prebin_index = f"least({prebins - 1}, (employees_before + employees) * {prebins} DIV employees_total)"
    return _aggregate_prebins(
        _running_totals_by_value(counts, ["employees"]), expr(prebin_index)
    )


def tree_prebins(counts: DataFrame, prebins: int) -> DataFrame:
    """Build pre-bins from a decision tree per feature, with at least ``1 / prebins`` of the values in each leaf.

    Unlike quantiles, these split points fall where the attrition rate changes. All trees are grown together,
    one depth level per scan of the counts, and each has at most ``prebins`` leaves.
    """
    spark = counts.sparkSession
    cumulative_df = materialize(
        _running_totals_by_value(counts, ["employees", "leavers"])
    )
    non_null_df = cumulative_df.filter("NOT is_null")
    roots = (
        non_null_df.filter("employees_before = 0")
        .select("feature", "employees_total", "leavers_total")
        .collect()
    )
    leaves = [(feature, 0, 0, *totals) for feature, *totals in roots]
    cuts = defaultdict(list)
    while leaves:
        splits = _best_splits(
            non_null_df, create_local_df(spark, leaves, _LEAF_SCHEMA), prebins
        ).collect()
        leaves = []
        for feature, start, start_leavers, stop, stop_leavers, cut in splits:
            leaves += [
                (feature, start, start_leavers, *cut),
                (feature, *cut, stop, stop_leavers),
            ]
            cuts[feature].append(cut.employees_before)

    cuts_df = create_local_df(spark, cuts.items(), "feature string, cuts array<bigint>")
    prebin_index = expr(
        "size(filter(coalesce(cuts, array()), cut -> cut <= employees_before))"
    )
    return _aggregate_prebins(
        cumulative_df.join(broadcast(cuts_df), "feature", "left"), prebin_index
    )


def _best_splits(
    cumulative_df: DataFrame, leaves_df: DataFrame, prebins: int
) -> DataFrame:
    """Return each splittable leaf with the ``cut`` that most reduces Gini impurity; ties prefer the lowest cut."""
    child_counts = {
        "below": expr("double(employees_before - start)"),
        "above": expr("double(stop - employees_before)"),
        "leavers_below": expr("leavers_before - start_leavers"),
        "leavers_above": expr("stop_leavers - leavers_before"),
    }
    return (
        cumulative_df.join(broadcast(leaves_df), "feature")
        .withColumns(child_counts)
        .withColumn(
            "gain",
            expr(
                "try_divide(pow(leavers_below * above - leavers_above * below, 2), below * above)"
            ),
        )
        .filter(f"least(below, above) * {prebins} >= employees_total AND gain > 0")
        .groupBy(*leaves_df.columns)
        .agg(
            expr(
                "max_by(struct(employees_before, leavers_before), struct(gain, -employees_before)) AS cut"
            )
        )
    )


def _running_totals_by_value(counts: DataFrame, sum_cols: list[str]) -> DataFrame:
    flagged_df = counts.withColumn("is_null", isnull("level"))
    return running_totals(
        flagged_df, sum_cols, order=["level"], by=["feature", "is_null"]
    )


def _aggregate_prebins(cumulative_df: DataFrame, prebin_index: Column) -> DataFrame:
    prebin = when(col("is_null"), NULL_BIN).otherwise(prebin_index)
    return cumulative_df.groupBy("feature", prebin.alias("prebin")).agg(
        F.min("level").alias("lowest"),
        F.sum("employees").alias("employees"),
        F.sum("leavers").alias("leavers"),
    )
