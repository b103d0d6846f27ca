"""Supervised binning: find the bins of a feature that maximize information value (IV).

Solves the problem in Navas-Palencia, "Optimal binning: mathematical programming formulation"
(2020). Spark aggregates the rows into ordered pre-bins with class counts. An exact dynamic program
then merges adjacent pre-bins, with each feature processed independently in a single task.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from rosterlens.operators.evidence import (
    INFORMATION_VALUE,
    JENSEN_SHANNON,
    WOE,
    level_counts,
    with_shares,
)
from rosterlens.operators.prebinning import NULL_BIN, quantile_prebins
from rosterlens.workspace import materialize

# IVs within this tolerance are treated as equal, so floating-point error does not break ties.
TIE_TOLERANCE = 1e-13
# Allowed leaver rate shapes per trend. Each shape is a sequence of increasing (1) or decreasing (-1) segments.
TRENDS = {
    "rising": [(1,)],
    "falling": [(-1,)],
    "monotone": [(1,), (-1,)],
    "peak": [(1, -1)],
    "valley": [(-1, 1)],
    "turning": [(1, -1), (-1, 1)],
}

_COUNT_COLUMNS = (
    "employees bigint, leavers bigint, employees_total bigint, leavers_total bigint"
)
_BIN_MEASURES = (
    "employees",
    "leavers",
    "leavers / employees AS leaver_rate",
    f"{WOE} AS woe",
    f"{INFORMATION_VALUE} AS iv",
    f"if({WOE} IS NULL, NULL, {JENSEN_SHANNON}) AS js",
)


def numeric_bins(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    num_prebins: int = 20,
    trend: str = "monotone",
    prebinning: Callable[[DataFrame, int], DataFrame] = quantile_prebins,
) -> DataFrame:
    """Return the optimal ``[lower_edge, upper_edge)`` bins of each numeric feature, with counts and metrics.

    Candidate split points come from ``prebinning``, by default the exact ``num_prebins``-quantiles. Every
    bin must contain both classes, and leaver rates must strictly follow ``trend``, one of ``TRENDS``. A peak
    or valley may be at either end, and a single bin is always allowed. Ties prefer fewer split points, then
    lower ones. Outer edges are null. Null values go to bin -1, which is exempt from these constraints.
    """
    if trend not in TRENDS:
        raise ValueError(f"the trend is one of {', '.join(TRENDS)}, not {trend!r}")
    bins_df = (
        prebinning(
            level_counts(df, features, label_col, level_type="double"), num_prebins
        )
        .groupBy("feature")
        .applyInPandas(
            lambda feature_pdf: _merge_numeric(feature_pdf, TRENDS[trend]),
            f"feature string, bin_no int, lower_edge double, upper_edge double, {_COUNT_COLUMNS}",
        )
    )
    return with_shares(bins_df).selectExpr(
        "feature", "bin_no", "lower_edge", "upper_edge", *_BIN_MEASURES
    )


def categorical_bins(
    df: DataFrame,
    features: Mapping[str, Column] | Sequence[str],
    label_col: str,
    max_bins: int = 20,
) -> DataFrame:
    """Return every level of each categorical feature with its ``bin_no`` and that bin's ``bin_woe``.

    Levels are sorted by leaver rate and adjacent levels are merged into bins. A bin needs both classes and
    at least ``1 / max_bins`` of the feature's non-null rows; a single bin is always allowed. Ties prefer
    fewer bins, then earlier split points. The null level goes to bin -1, which is exempt from these constraints.

    Levels with the same rate share a bin, so a task receives one row per distinct rate rather than per level.
    Distinct rates require distinct counts, which keeps their cardinality low even for free text.
    """
    levels_df = materialize(_level_rates(df, features, label_col))
    ranges_df = _bin_by_rate(levels_df, max_bins).selectExpr(
        "feature", "bin_no", "lowest_rate", "highest_rate", f"{WOE} AS bin_woe"
    )
    # Safe to broadcast: each feature has at most max_bins + 1 ranges.
    return (
        levels_df.join(broadcast(ranges_df), "feature")
        .where(
            f"if(level IS NULL, bin_no = {NULL_BIN}, rate >= lowest_rate AND rate <= highest_rate)"
        )
        .select("feature", "level", "employees", "leavers", "bin_no", "bin_woe")
    )


def categorical_bin_table(
    df: DataFrame,
    features: Mapping[str, Column] | Sequence[str],
    label_col: str,
    max_bins: int = 20,
) -> DataFrame:
    """Return one row per bin of :func:`categorical_bins`, with its range of level rates, counts and metrics."""
    bins_df = _bin_by_rate(_level_rates(df, features, label_col), max_bins)
    # The null level is excluded from the optimization and has its own bin, so use that bin's rate.
    rate_exprs = (
        f"coalesce({name}, leavers / employees) AS {name}"
        for name in ("lowest_rate", "highest_rate")
    )
    return bins_df.selectExpr("feature", "bin_no", *rate_exprs, *_BIN_MEASURES)


def _level_rates(
    df: DataFrame, features: Mapping[str, Column] | Sequence[str], label_col: str
) -> DataFrame:
    rate = expr("if(level IS NULL, NULL, leavers / employees)")
    return level_counts(df, features, label_col).withColumn("rate", rate)


def _bin_by_rate(levels_df: DataFrame, max_bins: int) -> DataFrame:
    return with_shares(
        levels_df.groupBy("feature", "rate")
        .agg(F.sum("employees").alias("employees"), F.sum("leavers").alias("leavers"))
        .groupBy("feature")
        .applyInPandas(
            lambda feature_pdf: _merge_categorical(feature_pdf, max_bins),
            f"feature string, bin_no int, lowest_rate double, highest_rate double, {_COUNT_COLUMNS}",
        )
    )


class Prebins:
    """Cumulative class counts of ordered pre-bins. A bin is a range ``[start, end)`` of pre-bins."""

    def __init__(self, sorted_pdf: pd.DataFrame, feature_pdf: pd.DataFrame) -> None:
        self.count = len(sorted_pdf)
        self.employees, self.leavers = (
            np.r_[0, sorted_pdf[name].cumsum()] for name in ("employees", "leavers")
        )
        self._all_leavers = feature_pdf.leavers.sum()
        self._all_stayers = feature_pdf.employees.sum() - self._all_leavers

    def counts(self, start: int, end: int) -> tuple[int, int]:
        """Return the employee and leaver counts of a bin."""
        return int(self.employees[end] - self.employees[start]), int(
            self.leavers[end] - self.leavers[start]
        )

    def information(self, start: int, ends: np.ndarray | int) -> np.ndarray:
        """Return the information value of each bin, or ``-inf`` for a bin that is missing a class."""
        leavers = self.leavers[ends] - self.leavers[start]
        stayers = self.employees[ends] - self.employees[start] - leavers
        with np.errstate(divide="ignore", invalid="ignore"):
            stayer_share = stayers / self._all_stayers
            leaver_share = leavers / self._all_leavers
            iv = (stayer_share - leaver_share) * np.log(stayer_share / leaver_share)
        return np.where((leavers > 0) & (stayers > 0), iv, -np.inf)


# A binning's total IV and its bounds: the start index of each bin, then the end index of the last.
Binning = tuple[float, tuple[int, ...]]


def _select_best_binning(candidates: Sequence[Binning]) -> Binning:
    """Return the binning with the highest IV, breaking ties by fewer bins, then earlier bounds."""
    max_iv = max(iv for iv, _ in candidates)
    tied = (binning for binning in candidates if binning[0] >= max_iv - TIE_TOLERANCE)
    return min(tied, key=lambda binning: (len(binning[1]), binning[1]))


def optimal_bounds_by_trend(
    prebins: Prebins, shapes: Sequence[tuple[int, ...]]
) -> tuple[int, ...]:
    """Return the bounds of the best binning whose leaver rates strictly follow one of the trend ``shapes``.

    Whether a bin can be appended depends only on the previous bin and the current trend segment, so the
    dynamic program stores the best binning for each combination of last bin and segment.
    """

    def compare_rates(previous_bin: tuple[int, int], next_bin: tuple[int, int]) -> int:
        (prev_employees, prev_leavers), (employees, leavers) = prebins.counts(
            *previous_bin
        ), prebins.counts(*next_bin)
        return leavers * prev_employees - prev_leavers * employees

    solutions = [(-np.inf, (0, prebins.count))]
    for shape in shapes:
        ending_at: dict[tuple[int, int], list[Binning]] = defaultdict(
            list, {(0, 0): [(0.0, (0,))]}
        )
        for start, end in combinations(range(prebins.count + 1), 2):
            bin_iv = float(prebins.information(start, end))
            for segment, direction in enumerate(shape):
                candidates = [
                    (iv + bin_iv, (*bounds, end))
                    for prev_segment in range(segment + 1)
                    for iv, bounds in ending_at[start, prev_segment]
                    if start == 0
                    or direction * compare_rates(bounds[-2:], (start, end)) > 0
                ]
                if candidates and bin_iv > -np.inf:
                    ending_at[end, segment].append(_select_best_binning(candidates))
        for segment in range(len(shape)):
            solutions += ending_at[prebins.count, segment]
    return _select_best_binning(solutions)[1]


def optimal_bounds_by_size(prebins: Prebins, max_bins: int) -> tuple[int, ...]:
    """Return the bounds of the best binning in which each bin has at least ``1 / max_bins`` of the employees.

    Pre-bins must be sorted by ascending rate. A bin's optimal end is then non-decreasing in its start
    (the Monge property), so divide and conquer solves k pre-bins in O(k log k) steps.
    """
    num_prebins = prebins.count
    min_bin_size = -(-prebins.employees[num_prebins] // max_bins)
    earliest_ends = np.searchsorted(prebins.employees, prebins.employees + min_bin_size)
    suffix_iv = np.r_[np.full(num_prebins, -np.inf), 0.0]
    suffix_bounds = {0: (0, num_prebins), num_prebins: (num_prebins,)}

    def solve(starts: range, min_end: int, max_end: int) -> None:
        if not starts:
            return
        start = starts[len(starts) // 2]
        ends = np.arange(max(min_end, earliest_ends[start]), max_end + 1)
        ivs = prebins.information(start, ends) + suffix_iv[ends]
        # If no feasible binning starts here, none starts at a later index either.
        if np.isfinite(ivs).any():
            is_best = ivs >= ivs.max() - TIE_TOLERANCE
            candidates = [
                (iv, (start, *suffix_bounds[end]))
                for iv, end in zip(ivs[is_best], ends[is_best])
            ]
            suffix_iv[start], suffix_bounds[start] = _select_best_binning(candidates)
            solve(range(start + 1, starts.stop), ends[is_best][0], max_end)
            max_end = ends[is_best][-1]
        solve(range(starts.start, start), min_end, max_end)

    # Each pass handles the start indices whose feasible ends have all been solved.
    first_solved = num_prebins
    while first_solved > 0:
        batch_start = int(np.searchsorted(earliest_ends, first_solved))
        solve(range(batch_start, first_solved), first_solved, num_prebins)
        first_solved = batch_start
    return suffix_bounds[0]


def _merge_numeric(
    feature_pdf: pd.DataFrame, shapes: Sequence[tuple[int, ...]]
) -> pd.DataFrame:
    sorted_pdf = feature_pdf[feature_pdf.prebin != NULL_BIN].sort_values("prebin")
    prebins = Prebins(sorted_pdf, feature_pdf)
    edges = [None, *sorted_pdf.lowest.iloc[1:], None]
    spans = pairwise(optimal_bounds_by_trend(prebins, shapes)) if prebins.count else []
    bins = [
        (edges[start], edges[end], *prebins.counts(start, end)) for start, end in spans
    ]
    return _bin_frame(
        bins,
        ["lower_edge", "upper_edge"],
        feature_pdf,
        feature_pdf[feature_pdf.prebin == NULL_BIN],
    )


def _merge_categorical(feature_pdf: pd.DataFrame, max_bins: int) -> pd.DataFrame:
    sorted_pdf = feature_pdf[feature_pdf.rate.notna()].sort_values("rate")
    prebins = Prebins(sorted_pdf, feature_pdf)
    rates = sorted_pdf.rate.tolist()
    spans = pairwise(optimal_bounds_by_size(prebins, max_bins)) if prebins.count else []
    bins = [
        (rates[start], rates[end - 1], *prebins.counts(start, end))
        for start, end in spans
    ]
    return _bin_frame(
        bins,
        ["lowest_rate", "highest_rate"],
        feature_pdf,
        feature_pdf[feature_pdf.rate.isna()],
    )


def _bin_frame(
    bins: list[tuple], bound_cols: list[str], pdf: pd.DataFrame, nulls_pdf: pd.DataFrame
) -> pd.DataFrame:
    """Number the bins, add the null bin if there is one, and attach the feature's name and totals."""
    rows = [(bin_no, *values) for bin_no, values in enumerate(bins)]
    rows += [
        (NULL_BIN, None, None, row.employees, row.leavers)
        for row in nulls_pdf.itertuples()
    ]
    return pd.DataFrame(
        rows, columns=["bin_no", *bound_cols, "employees", "leavers"]
    ).assign(
        feature=pdf.feature.iloc[0],
        employees_total=pdf.employees.sum(),
        leavers_total=pdf.leavers.sum(),
    )
