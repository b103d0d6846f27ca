"""Exact summary statistics and histograms by group.

Inputs are in long format, with a double column named ``value``. Nulls are ignored.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from rosterlens.operators.positions import running_totals
from rosterlens.sources.tables import create_local_df
from rosterlens.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev``, ``lowest``, exact quartiles and ``highest`` per non-empty group.

    Spark's ``percentile`` collects a group's distinct values in a single task. To avoid that, this
    counts each distinct value and locates the quartiles from the cumulative counts.
    """
    return _describe_counts(_count_values(values, by), by)


def _count_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        values.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(count("*").alias("n"))
    )


def _describe_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        running_totals(
            counts.withColumn("mass", expr("n * value")),
            ["n", "mass"],
            order=["value"],
            by=by,
        )
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            expr("sum(mass) / sum(n) AS mean"),
            expr(
                "sqrt(try_divide(sum(n * pow(value - mass_total / n_total, 2)), sum(n) - 1)) AS stddev"
            ),
            F.min("value").alias("lowest"),
            *(_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            F.max("value").alias("highest"),
        )
    )


def _quantile(fraction: float) -> Column:
    """Linearly interpolate between the values on either side of the 0-based position ``fraction * (n - 1)``."""
    position = f"{fraction}D * (n_total - 1)"
    lower, upper = (
        expr(f"max(value) FILTER (WHERE n_before <= {func}({position}))")
        for func in ("floor", "ceil")
    )
    return lower + (upper - lower) * expr(f"max({position} % 1)")


def fixed_histogram(values: DataFrame, series: str, bins: int = 10) -> DataFrame:
    """Compute a histogram for each series, with ``bins`` equal-width bins between its minimum and maximum.

    Assumes a small number of series. A constant series uses the range ``[value - 0.5, value + 0.5]``.
    """
    values = materialize(values.filter("value IS NOT NULL"))
    bin_specs = []
    for name, min_value, max_value in (
        values.groupBy(series).agg(F.min("value"), F.max("value")).collect()
    ):
        if min_value == max_value:
            min_value = min_value - 0.5
            max_value = max_value + 0.5
        bin_specs.append((name, min_value, max_value - min_value, bins))
    return _count_bins(values.withColumn("n", lit(1)), series, bin_specs)


def auto_histogram(values: DataFrame, series: str) -> DataFrame:
    """Compute equal-width histograms for a small number of series, with bin counts from :func:`auto_bin_count`."""
    counts = materialize(_count_values(values, [series]))
    bin_specs = []
    for summary in _describe_counts(counts, [series]).collect():
        span = summary.highest - summary.lowest
        bins = auto_bin_count(summary.n, span, summary.p75 - summary.p25)
        bin_specs.append((summary[series], summary.lowest, span, bins))
    return _count_bins(counts, series, bin_specs)


def auto_bin_count(n: int, span: float, interquartile_range: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, capping the latter at ``2 * sqrt(n)``."""
    if span == 0:
        return 1
    freedman_diaconis = (
        span * n ** (1 / 3) / (2 * interquartile_range)
        if interquartile_range
        else math.inf
    )
    return math.ceil(max(math.log2(n) + 1, min(freedman_diaconis, 2 * math.sqrt(n))))


def _count_bins(
    values: DataFrame, series: str, bin_specs: Iterable[tuple[str, float, float, int]]
) -> DataFrame:
    """Return the edges and the sum of ``n`` for every bin of each series. The last bin includes its upper edge."""
    spec_df = create_local_df(
        values.sparkSession,
        bin_specs,
        f"{series} string, origin double, span double, bins int",
    )
    bin_no = expr(
        "int(least(bins - 1, floor(try_divide((value - origin) * bins, span)))) AS bin_no"
    )
    # The bin specs have one row per series, so they are safe to broadcast.
    counts = (
        values.join(broadcast(spec_df), series)
        .groupBy(series, bin_no)
        .agg(F.sum("n").alias("n"))
    )
    return (
        spec_df.withColumn("bin_no", expr("explode(sequence(0, bins - 1))"))
        .join(counts, [series, "bin_no"], "left")
        .selectExpr(
            series,
            "bin_no",
            "origin + bin_no * span / bins AS lower_edge",
            "origin + (bin_no + 1) * span / bins AS upper_edge",
            "coalesce(n, 0) AS employees",
        )
    )
