"""Skew-resistant joins for data in which a few keys, such as a courtesy card or an agency id, have many rows.

Rows with a hot key are distributed across several salts, and the matching rows on the other side are replicated
once per salt. The result is always the same as that of a plain join.
"""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rosterlens.session import setting
from rosterlens.workspace import materialize

# A key is salted if a task would read or produce more than this many rows for it.
HOT_KEY_ROWS = 20_000
# Only the N heaviest keys are salted. Any other key accounts for less than 1/N of the work.
MOST_HOT_KEYS = 1_000
# Fraction of rows sampled to detect hot keys. It affects partitioning only, not results.
PROBED_SHARE = 0.02
# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 250_000
# This many bits per key gives a Bloom filter a false positive rate of about 1 in 2,000.
FILTER_BITS_PER_KEY = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small. Otherwise its join shuffles."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_hot_keys(rows: DataFrame, key: str) -> dict:
    """Detect keys, including null, with too many rows for one task, and map each to its salt count."""
    sampled_keys = rows.select(key).sample(PROBED_SHARE, seed=0)
    key_weights = sampled_keys.groupBy(key).agg(
        (count("*") / PROBED_SHARE).alias("_work")
    )
    return {row[key]: row["_salts"] for row in _collect_heaviest_keys(key_weights)}


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    also_on: Sequence[str] = (),
    hot: Mapping | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key including null, to a table with few rows per key.

    The join keys are ``key`` and ``also_on``. If ``rows`` is expensive to compute, run :func:`find_hot_keys` on
    the materialized table that its keys come from and pass the result as ``hot``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join is inner, left, semi or anti, not {how}")
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(other, [key, *also_on], how)

    salted_df, replicated_df = _apply_salts(
        rows, other.dropna(subset=[key]), key, hot, "_salt"
    )
    return salted_df.join(replicated_df, [key, *also_on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a narrow lookup ``table`` with few rows per key.

    Uses a broadcast join if the table is small and a salted join otherwise, because adaptive query execution (AQE)
    does not split a hot key when the table is aggregated by that key. The table is read twice, to count and to join,
    so materialize it if it is expensive to compute.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, how)


def bloom_filter_join(rows: DataFrame, filtered_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``filtered_df`` using a runtime Bloom filter, and materialize the result.

    ``filtered_df`` must be a ``where`` on a materialized table that selects a small subset of the keys in ``rows``.

    Spark applies a Bloom filter of those keys while scanning ``rows``, before any aggregation by key. The filter is
    capped, at 8 MB by default, so unlike a broadcast table it stays small. By default Spark injects it only for a
    scan of at least 10 GB and a creation side under 10 MB, so the join runs here with those thresholds disabled.
    """
    spark = rows.sparkSession
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    num_keys = max(filtered_df.count(), 1)
    with (
        setting(spark, f"{prefix}.applicationSideScanSizeThreshold", 0),
        setting(spark, f"{prefix}.creationSideThreshold", sys.maxsize),
        setting(spark, f"{prefix}.expectedNumItems", num_keys),
        setting(spark, f"{prefix}.numBits", num_keys * FILTER_BITS_PER_KEY),
    ):
        return materialize(rows.join(filtered_df, key))


def bloom_might_contain(df: DataFrame, key: str) -> Column:
    """Return a non-null predicate that tests whether ``key`` is in the materialized ``df``, with rare false positives.

    This exposes the size-capped Bloom filter of :func:`bloom_filter_join` as a column, for callers that also need
    the non-matching rows.
    """
    spark = df.sparkSession
    key_hash = xxhash64(key)
    num_keys = lit(max(df.count(), 1)).cast("long")
    bloom = _spark_expression(
        spark,
        "aggregate.BloomFilterAggregate",
        key_hash,
        num_keys,
        num_keys * FILTER_BITS_PER_KEY,
    )
    might_contain = _spark_expression(
        spark, "BloomFilterMightContain", df.select(bloom).scalar(), key_hash
    )
    # The Bloom filter of an empty table is null.
    return coalesce(might_contain, lit(False))


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join two tables that may both have many rows per key. Both are read twice.

    Two moderately sized groups can produce a very large output, which AQE does not anticipate. Keys are
    therefore weighted by their input and output row counts, and the larger side of each hot key is salted.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a many-to-many join is inner or left, not {how}")
    right = right.dropna(subset=[key])
    tagged_keys = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    hot = _collect_heaviest_keys(
        tagged_keys.groupBy(key)
        .agg(
            expr("count_if(_is_left) AS _left"),
            expr("count_if(NOT _is_left) AS _right"),
        )
        .withColumn("_work", expr("(_left + 1D) * (_right + 1D)"))
    )
    if not hot:
        return left.join(right, key, how)

    hot_left = {row[key]: row["_salts"] for row in hot if row["_left"] >= row["_right"]}
    hot_right = {row[key]: row["_salts"] for row in hot if row["_left"] < row["_right"]}
    left, right = _apply_salts(left, right, key, hot_left, "_left_salt")
    right, left = _apply_salts(right, left, key, hot_right, "_right_salt")
    # Repartition explicitly, or AQE would coalesce the salted partitions into one task because they are small in bytes.
    join_keys = [key, "_left_salt", "_right_salt"]
    num_partitions = _max_salts(left)
    right = right.withColumn("_is_match", lit(True))
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys, how
    )
    # A replicated left row always has a match, but not necessarily for every salt, so drop its unmatched replicas.
    should_keep = col("_is_match") | (_salt_count(key, hot_right) == 1)
    return joined_df.filter(should_keep).drop("_left_salt", "_right_salt", "_is_match")


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join on ``key``, adding ``suffixes`` to the non-key columns present on both sides."""
    shared_cols = (set(left.columns) & set(right.columns)) - {key}
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for side, suffix in zip((left, right), suffixes)
    )
    return many_to_many_join(left, right, key)


def _spark_expression(spark: SparkSession, name: str, *arguments: Column) -> Column:
    """Build a Catalyst expression by class name, for those not exposed in SQL or ``pyspark.sql.functions``."""
    sql = spark._jvm.org.apache.spark.sql
    inputs = [spark._jsparkSession.expression(argument._jc) for argument in arguments]
    return Column(
        sql.classic.ExpressionUtils.column(
            getattr(sql.catalyst.expressions, name)(*inputs)
        )
    )


def _max_salts(rows: DataFrame) -> int:
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _collect_heaviest_keys(key_weights: DataFrame) -> list[Row]:
    """Collect the hot keys with the highest ``_work``, each with its salt count in ``_salts``."""
    # Rounding up to a power of two leaves few distinct salt counts, so each row needs only a few set lookups.
    num_salts = F.pow(2, ceil(log2(col("_work") / HOT_KEY_ROWS)))
    hot = key_weights.filter(col("_work") > HOT_KEY_ROWS).orderBy(desc("_work"))
    return hot.withColumn(
        "_salts", least(num_salts, lit(_max_salts(key_weights))).cast("int")
    ).take(MOST_HOT_KEYS)


def _apply_salts(
    rows: DataFrame, partners: DataFrame, key: str, salt_counts: Mapping, name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row in ``rows``, and replicate each row in ``partners`` once per salt of its key."""
    num_salts = _salt_count(key, salt_counts)
    # Hashing the partition ID spreads out exact duplicates. Unlike a random salt, it is stable across task retries.
    row_hash = F.hash(spark_partition_id(), *rows.columns)
    return (
        rows.withColumn(name, pmod(row_hash, num_salts)),
        partners.withColumn(name, explode(sequence(lit(0), num_salts - 1))),
    )


def _salt_count(key: str, salt_counts: Mapping) -> Column:
    cases = when(isnull(key), salt_counts.get(None, 1))
    for num_salts in sorted(set(salt_counts.values()), reverse=True):
        keys = [
            value
            for value in salt_counts
            if value is not None and salt_counts[value] == num_salts
        ]
        cases = cases.when(col(key).isin(keys), num_salts)
    return cases.otherwise(1)
