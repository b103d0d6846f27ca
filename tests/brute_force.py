"""Brute-force reference implementation of optimal binning."""

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate, pairwise

Counts = tuple[int, int]


def evidence(
    counts: Counts, totals: Counts
) -> tuple[float | None, float | None, float | None]:
    """Compute a bin's WoE, IV and JS divergence from the bin and overall (employees, leavers) counts."""
    (employees, leavers), (total_employees, total_leavers) = counts, totals
    if not 0 < leavers < employees:
        return None, None, None
    p = (employees - leavers) / (total_employees - total_leavers)
    q = leavers / total_leavers
    woe, mixture = math.log(p / q), (p + q) / 2
    return (
        woe,
        (p - q) * woe,
        (p * math.log(p / mixture) + q * math.log(q / mixture)) / 2,
    )


def compute_separation_metrics(bin_counts: list) -> tuple[float, float, float, float]:
    """Compute IV, JS divergence, Gini and KS directly from their definitions, given (stayers, leavers) per bin."""
    stayers, leavers = (float(sum(counts)) for counts in zip(*bin_counts))
    bins = sorted(
        (n_left / (n_stayed + n_left), n_stayed / stayers, n_left / leavers)
        for n_stayed, n_left in bin_counts
    )
    iv = sum((p - q) * math.log(p / q) for _, p, q in bins if p and q)
    js = (
        sum(
            share * math.log(2 * share / sum(shares))
            for _, *shares in bins
            for share in shares
            if share
        )
        / 2
    )
    gini = sum(
        math.copysign(q * p, rate_a - rate_b)
        for rate_a, _, q in bins
        for rate_b, p, _ in bins
        if rate_a != rate_b
    )
    ks = max(abs(gap) for gap in accumulate(p - q for _, p, q in bins))
    return float(iv), float(js), float(gini), float(ks)


def find_optimal_binning(
    outcomes: list[int],
    ends: list[int],
    totals: Counts,
    is_valid: Callable[[list[Counts]], bool],
) -> list[int]:
    """Return the bin end offsets that maximize IV over ordered outcomes. Every prefix of bins must be valid."""
    cumulative_leavers = {end: sum(outcomes[:end]) for end in [0, *ends]}

    def enumerate_binnings(
        boundaries: list[int], bins: list[Counts]
    ) -> Iterator[tuple[float, int, list[int]]]:
        if boundaries[-1] == len(outcomes):
            yield -round(
                math.fsum(evidence(counts, totals)[1] for counts in bins), 12
            ), len(bins), boundaries[1:]
        for end in ends:
            counts = (
                end - boundaries[-1],
                cumulative_leavers[end] - cumulative_leavers[boundaries[-1]],
            )
            if 0 < counts[1] < counts[0] and is_valid([*bins, counts]):
                yield from enumerate_binnings([*boundaries, end], [*bins, counts])

    return min(enumerate_binnings([0], []), default=(0, 0, [len(outcomes)]))[2]


def quantile_cuts(values: list[float], outcomes: list[int]) -> set[float]:
    return {values[math.ceil(Fraction(j * len(values), 20)) - 1] for j in range(1, 20)}


def tree_cuts(values: list[float], outcomes: list[int]) -> set[float]:
    """Return the split points of a classification tree grown recursively on sorted values with exact Gini impurity."""
    cumulative_leavers = [0, *accumulate(outcomes)]

    def impurity(start: int, stop: int) -> Fraction:
        leavers = cumulative_leavers[stop] - cumulative_leavers[start]
        return Fraction(leavers * (stop - start - leavers), stop - start)

    def split_node(start: int, stop: int) -> set[float]:
        candidates = [i for i in range(start + 1, stop) if values[i - 1] < values[i]]
        valid_splits = [
            i for i in candidates if 20 * min(i - start, stop - i) >= len(values)
        ]
        min_impurity, i = min(
            ((impurity(start, i) + impurity(i, stop), i) for i in valid_splits),
            default=(math.inf, 0),
        )
        return (
            {values[i]} | split_node(start, i) | split_node(i, stop)
            if min_impurity < impurity(start, stop)
            else set()
        )

    return split_node(0, len(values))


def numeric_bins(
    observed: list[tuple[float | None, int]],
    course: str = "u*|d*",
    find_cuts: Callable = quantile_cuts,
) -> list[tuple]:
    """Return bin_no, edges, employees, leavers, rate, woe, iv and js for each bin of a numeric feature.

    ``course`` is a regex that constrains the leaver rate trend between adjacent bins: 'u' for up, 'd' for down.
    """

    def matches_trend(bins: list[Counts]) -> bool:
        changes = (
            curr[1] * prev[0] - prev[1] * curr[0] for prev, curr in pairwise(bins)
        )
        return bool(
            re.fullmatch(
                course,
                "".join(
                    "u" if change > 0 else "d" if change else "=" for change in changes
                ),
            )
        )

    totals = len(observed), sum(outcome for _, outcome in observed)
    non_null = sorted(pair for pair in observed if pair[0] is not None)
    values = [value for value, _ in non_null]
    outcomes = [outcome for _, outcome in non_null]
    bins = []
    if non_null:
        cuts = find_cuts(values, outcomes)
        candidate_ends = sorted(
            {bisect_left(values, cut) for cut in cuts} | {len(values)}
        )
        ends = find_optimal_binning(outcomes, candidate_ends, totals, matches_trend)
        edges = [None, *(values[end] for end in ends[:-1]), None]
        bins = [
            (i, edges[i], edges[i + 1], outcomes[start:end])
            for i, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    if null_bin_outcomes := [outcome for value, outcome in observed if value is None]:
        bins.append((-1, None, None, null_bin_outcomes))
    return [
        (
            *bin_spec,
            len(labels),
            sum(labels),
            sum(labels) / len(labels),
            *evidence((len(labels), sum(labels)), totals),
        )
        for *bin_spec, labels in bins
    ]


def categorical_bins(observed: list[tuple[str | None, int]]) -> list[tuple]:
    """Return level, employees, leavers, bin_no and bin_woe for each level of a categorical feature."""
    totals = len(observed), sum(outcome for _, outcome in observed)
    counts: dict[str | None, Counts] = {}
    for level, outcome in observed:
        employees, leavers = counts.get(level, (0, 0))
        counts[level] = employees + 1, leavers + outcome
    rates = {
        level: Fraction(leavers, employees)
        for level, (employees, leavers) in counts.items()
    }
    non_null = sorted(
        (rates[level], outcome) for level, outcome in observed if level is not None
    )
    outcomes = [outcome for _, outcome in non_null]
    end_by_rate = {
        level_rate: position
        for position, (level_rate, _) in enumerate(non_null, start=1)
    }
    ends = find_optimal_binning(
        outcomes,
        sorted(end_by_rate.values()),
        totals,
        lambda bins: 20 * bins[-1][0] >= len(outcomes),
    )
    rows = []
    for level, level_counts in counts.items():
        bin_no = -1 if level is None else bisect_left(ends, end_by_rate[rates[level]])
        labels = (
            outcomes[[0, *ends][bin_no] : ends[bin_no]] if level is not None else None
        )
        rows.append(
            (
                level,
                *level_counts,
                bin_no,
                evidence(
                    level_counts if labels is None else (len(labels), sum(labels)),
                    totals,
                )[0],
            )
        )
    return rows
