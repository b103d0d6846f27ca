"""Point estimates and confidence intervals per attribute and category, for use in category charts."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pandas_udf,
    sqrt,
    try_divide,
    xxhash64,
)

from rosterlens.operators.cleaning import category_columns
from rosterlens.operators.distributions import QUARTILES, describe
from rosterlens.operators.positions import running_totals
from rosterlens.operators.reshaping import to_long

# The z-score and percentile bounds of a 95% confidence interval.
Z_SCORE_95 = 1.96
PERCENTILES_95 = (2.5, 97.5)

_CATEGORY_KEY = ("attribute", "category")


class SortedValues(NamedTuple):
    """Columns of the frequency table that an estimator aggregates, with one row per distinct target ``value``.

    ``copies`` is the value's frequency and ``below`` is the number of smaller observations. ``size`` and ``mean``
    cover the whole category. Estimators built on these are exact without collecting a category in a single task.
    """

    value: Column
    copies: Column
    below: Column
    size: Column
    mean: Column

    def mean_between(self, start: Column, stop: Column) -> Column:
        """Return the mean of the target values at the 0-based sorted positions ``[start, stop)``."""
        overlap = greatest(
            least(self.below + self.copies, stop) - greatest(self.below, start), lit(0)
        )
        return try_divide(F.sum(self.value * overlap), F.sum(overlap))


Estimator = Callable[[SortedValues], Column]


def _sample_stddev(values: SortedValues) -> Column:
    return sqrt(
        try_divide(
            F.sum(values.copies * (values.value - values.mean) ** 2),
            F.sum(values.copies) - 1,
        )
    )


ESTIMATORS: dict[str, Estimator] = {
    "mean": lambda values: F.max(values.mean),
    "median": lambda values: values.mean_between(
        floor((values.size - 1) / 2), floor(values.size / 2) + 1
    ),
    "sum": lambda values: F.sum(values.value * values.copies),
    "stddev": _sample_stddev,
}


def estimate_by_category(
    df: DataFrame,
    target: str,
    estimators: Sequence[str] | Mapping[str, Estimator] = ("mean",),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Compute an ``estimate`` of ``target`` for each attribute, non-null category and estimator.

    ``employees`` counts the rows with a non-null target. ``estimators`` is a sequence of names from :data:`ESTIMATORS`
    or a mapping of names to custom functions. ``attributes`` defaults to the categorical columns other than ``target``.
    """
    if not isinstance(estimators, Mapping):
        estimators = {name: ESTIMATORS[name] for name in estimators}
    if not (
        attributes := attributes
        or [name for name in category_columns(df) if name != target]
    ):
        raise ValueError("name the attributes: no column is marked as a category")
    targets = df.select(*attributes, col(target).cast("double").alias("_target")).where(
        "_target IS NOT NULL"
    )
    counts = (
        _unpivot_attributes(targets, attributes, "_target")
        .groupBy(*_CATEGORY_KEY, "_target")
        .agg(count("*").alias("n"))
    )
    counts = counts.withColumn("amount", expr("_target * n"))
    cumulative_df = running_totals(counts, ["n", "amount"], ["_target"], _CATEGORY_KEY)
    values = SortedValues(
        *map(expr, ("_target", "n", "n_before", "n_total", "amount_total / n_total"))
    )
    estimates = array(
        *(estimator(values).cast("double") for estimator in estimators.values())
    )
    return (
        cumulative_df.groupBy(*_CATEGORY_KEY)
        .agg(
            F.sum("n").alias("employees"),
            map_from_arrays(lit(list(estimators)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("estimator", "estimate"))
        .select(*_CATEGORY_KEY, "estimator", "employees", "estimate")
    )


def _unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], keep_col: str
) -> DataFrame:
    return to_long(df, attributes, _CATEGORY_KEY, "string", keep=[keep_col]).where(
        "category IS NOT NULL"
    )


def category_means(df: DataFrame, attributes: Sequence[str], target: str) -> DataFrame:
    """Compute the target's mean, quartiles and normal 95% confidence interval per attribute and non-null category."""
    values = _unpivot_attributes(
        df.withColumn("value", col(target).cast("double")), attributes, "value"
    )
    margin = f"{Z_SCORE_95}D * stddev / sqrt(n)"
    return describe(values, _CATEGORY_KEY).selectExpr(
        *_CATEGORY_KEY,
        "n AS employees",
        "mean AS estimate",
        *QUARTILES,
        f"mean - {margin} AS ci_low",
        f"mean + {margin} AS ci_high",
        "mean < 0 AS is_negative",
    )


def bootstrap_rates(
    df: DataFrame,
    attributes: Sequence[str],
    outcome: str,
    resamples: int = 1_000,
    seed: int = 42,
) -> DataFrame:
    """Compute the rate of a 0/1 outcome and its 95% bootstrap interval per attribute and non-null category.

    Resampling n binary values with replacement is equivalent to a binomial draw, so rows are aggregated
    once and only the counts are resampled. Each category has its own random generator, seeded from
    ``seed`` and the category key, so the intervals are reproducible regardless of partitioning.
    """

    @pandas_udf("ci_low double, ci_high double")
    def bootstrap_ci(
        sizes: pd.Series, rates: pd.Series, group_seeds: pd.Series
    ) -> pd.DataFrame:
        bounds = [
            np.percentile(
                np.random.default_rng(group_seed % 2**64).binomial(n, rate, resamples),
                PERCENTILES_95,
            )
            / n
            for n, rate, group_seed in zip(sizes, rates, group_seeds)
        ]
        return pd.DataFrame(bounds, columns=["ci_low", "ci_high"])

    return (
        _unpivot_attributes(df, attributes, outcome)
        .groupBy(*_CATEGORY_KEY)
        .agg(count("*").alias("employees"), avg(outcome).alias("leaver_rate"))
        .withColumn(
            "interval",
            bootstrap_ci(
                "employees", "leaver_rate", xxhash64(lit(seed), *_CATEGORY_KEY)
            ),
        )
        .select(*_CATEGORY_KEY, "employees", "leaver_rate", "interval.*")
    )
