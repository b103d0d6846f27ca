"""Exact positions in a sort order: row numbers, running totals and equal-count ranks.

A window over a whole table, or over a heavily skewed group, runs in a single task. These operators
range-partition the data instead, compute results within each partition, and add an offset from the
preceding partitions.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from rosterlens.functions.text import recode
from rosterlens.workspace import materialize

# Maximum number of keys that one task sorts when searching for a position.
KEYS_PER_TASK = 100_000
# Sample size for pivot selection. Pivots from a sample this size narrow a search to about 3% of the keys.
PIVOT_CANDIDATES = 20_000

_PARTITION_KEY = ["_group", "_slice"]
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def number_rows(
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str] = (),
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each ``by`` group, sorted by ``order``.

    Without ``order`` or ``by``, rows are numbered in their existing order and are not shuffled.
    """
    indexed_df = materialize(
        _range_partition(rows, by, order).withColumn(
            "_index", monotonically_increasing_id()
        )
    )
    stats_df = indexed_df.groupBy(_PARTITION_KEY).agg(
        count("*").alias("_rows"), F.min("_index").alias("_first")
    )
    window = (
        Window.partitionBy("_group").orderBy("_slice").rowsBetween(*_PRECEDING_ROWS)
    )
    offsets_df = stats_df.select(
        *_PARTITION_KEY,
        (_sum_over("_rows", window) - col("_first") + start).alias("_shift"),
    )
    # Without groups there is one offset per partition regardless of row count, so it is safe to broadcast.
    joined_df = indexed_df.join(
        offsets_df if by else broadcast(offsets_df), _PARTITION_KEY
    )
    return joined_df.select(*rows.columns, expr("_index + _shift").alias(name))


def running_totals(
    rows: DataFrame, sum_cols: Sequence[str], order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """For each of ``sum_cols``, add its sum over the group's preceding rows and over the whole group.

    The new columns are ``<column>_before`` and ``<column>_total``. ``order`` must be unique within a group.
    """
    partitioned_df = materialize(_range_partition(rows, by, order))
    group_window = Window.partitionBy("_group")
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(*_PRECEDING_ROWS)
    offsets_df = (
        partitioned_df.groupBy(_PARTITION_KEY)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *_PARTITION_KEY,
            *(
                _sum_over(name, preceding_partitions).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    preceding_rows = (
        Window.partitionBy(_PARTITION_KEY).orderBy(*order).rowsBetween(*_PRECEDING_ROWS)
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before") + _sum_over(name, preceding_rows)
        for name in sum_cols
    }
    return (
        partitioned_df.join(offsets_df, _PARTITION_KEY)
        .withColumns(prefix_sums)
        .drop(*_PARTITION_KEY)
    )


def _range_partition(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into numbered range partitions. Spark resamples the bounds on each run, so materialize the result."""
    if by or order:
        rows = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # Null struct fields compare equal, so wrapping the group in a struct gives a null-safe join key.
    return rows.withColumns(
        {"_group": struct(*by) if by else lit(0), "_slice": spark_partition_id()}
    )


def _sum_over(column: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))


def sort_key(*columns: Column) -> Column:
    """Build a composite key that sorts rows by the given columns in ascending order."""
    return struct(
        *(column.alias(f"part_{index}") for index, column in enumerate(columns))
    )


def find_keys_at_positions(
    rows: DataFrame,
    key: Column,
    positions: Sequence[int],
    row_count: int,
    pivots: Sequence[tuple] = (),
) -> list[Column]:
    """Return the exact values of a :func:`sort_key` at the given 0-based sorted positions, as literals.

    Comparing keys with these values buckets rows without a shuffle. Uses Floyd-Rivest selection, which
    scans and counts, and sorts only the few keys around each position. A caller that knows the key
    distribution can save a scan by passing ascending ``pivots`` that are likely to bracket the positions.
    """
    keys_by_position = _find_keys(
        rows.select(key.alias("key")), set(positions), row_count, pivots
    )
    return [_literal_key(keys_by_position[position]) for position in positions]


def _find_keys(
    df: DataFrame, positions: set[int], key_count: int, pivots: Sequence[tuple] = ()
) -> dict[int, tuple]:
    """Count the keys between pivots, then recurse into the segments that contain the positions."""
    if not positions:
        return {}
    if key_count <= KEYS_PER_TASK:
        sorted_df = _collect_sorted_keys(df.orderBy("key").limit(max(positions) + 1))
        return dict(
            zip(
                positions,
                sorted_df.selectExpr(
                    *(f"keys[{position}]" for position in positions)
                ).first(),
            )
        )

    # Segment 2i holds the keys strictly between pivots i - 1 and i; segment 2i + 1 holds those equal to pivot i.
    pivots = pivots or _sample_pivots(df, positions, key_count)
    key = col("key")
    segment = when(lit(False), None)
    for index, pivot in enumerate(map(_literal_key, pivots)):
        segment = segment.when(key <= pivot, 2 * index + (key == pivot).cast("int"))
    segmented_df = df.withColumn("segment", segment.otherwise(2 * len(pivots)))

    keys_by_position, small_segments, large_segments, start = {}, {}, {}, 0
    for segment_id, size in sorted(segmented_df.groupBy("segment").count().collect()):
        if segment_positions := {
            position for position in positions if start <= position < start + size
        }:
            if segment_id % 2:
                keys_by_position |= dict.fromkeys(
                    segment_positions, pivots[segment_id // 2]
                )
            elif size <= KEYS_PER_TASK:
                small_segments[segment_id] = start
            else:
                large_segments[segment_id] = (
                    start,
                    {position - start for position in segment_positions},
                    size,
                )
        start += size

    filtered_df = _filter_segments(segmented_df, [*small_segments, *large_segments])
    if large_segments:
        filtered_df = materialize(filtered_df)
    for segment_id, (start, offsets, size) in large_segments.items():
        keys_by_offset = _find_keys(
            filtered_df.filter(col("segment") == segment_id).select("key"),
            offsets,
            size,
        )
        keys_by_position |= {
            start + offset: value for offset, value in keys_by_offset.items()
        }
    return keys_by_position | _sort_and_pick(
        filtered_df, small_segments, positions - keys_by_position.keys()
    )


def _filter_segments(df: DataFrame, segment_ids: list[int]) -> DataFrame:
    # Avoid a plain filter: predicate pushdown would move it below the projection and compute the key once per pivot.
    return df.select(
        inline(when(col("segment").isin(segment_ids), array(struct("segment", "key"))))
    )


def _sort_and_pick(
    df: DataFrame, segment_starts: Mapping[int, int], positions: Collection[int]
) -> dict[int, tuple]:
    """Return the keys at ``positions``, given each segment's start position. Each segment must fit in one task."""
    if not positions:
        return {}
    offset = row_number().over(Window.partitionBy("segment").orderBy("key")) - 1
    position = recode("segment", segment_starts).cast("bigint") + offset
    ranked_df = df.filter(col("segment").isin(list(segment_starts))).select(
        position.alias("position"), "key"
    )
    return dict(ranked_df.filter(col("position").isin(list(positions))).collect())


def _sample_pivots(df: DataFrame, positions: set[int], key_count: int) -> list[tuple]:
    """Sample ascending pivots that very likely bracket each position. A miss adds a pass but stays exact."""
    margin = 2 / math.sqrt(PIVOT_CANDIDATES)
    quantiles = {
        min(max(position / key_count + sign * margin, 0), 1)
        for position in positions
        for sign in (-1, 1)
    }
    sample_df = _collect_sorted_keys(df.sample(PIVOT_CANDIDATES / key_count))
    pivots_df = sample_df.selectExpr(
        *(f"get(keys, int({q}D * (size(keys) - 1)))" for q in sorted(quantiles))
    )
    return [pivot for pivot in pivots_df.first() if pivot is not None]


def _collect_sorted_keys(small_df: DataFrame) -> DataFrame:
    return small_df.agg(expr("sort_array(collect_list(key)) AS keys"))


def _literal_key(key: tuple) -> Column:
    return sort_key(*map(lit, key))


def equal_count_rank(
    rows: DataFrame, key: Column, row_count: int, groups: int = 5
) -> Column:
    """Return each row's 0-based quantile bucket, based on its position when sorted by ``key``.

    Position ``i`` of ``n`` has rank ``(groups * i - 1) // (n - 1)``, and the first has rank 0. Unlike
    ``ntile``, this spreads the remainder over both ends: seven rows get 0, 0, 1, 2, 3, 4, 4.
    """
    starts = (
        [rank * (row_count - 1) // groups + 1 for rank in range(1, groups)]
        if row_count > 1
        else []
    )
    return sum(
        (
            (key >= bound).cast("int")
            for bound in find_keys_at_positions(rows, key, starts, row_count)
        ),
        lit(0),
    )
