"""Type casting, text normalization and deduplication for raw extracts."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, trim
from pyspark.sql.types import DataType, StringType

from rosterlens.functions.parsing import parse_as
from rosterlens.functions.text import normalize_text
from rosterlens.operators.joins import (
    bloom_might_contain,
    salted_join,
    bloom_filter_join,
)
from rosterlens.workspace import materialize


class KeyReport(NamedTuple):
    """Counts of the null keys and duplicates that deduplicating by key would remove."""

    null_keys: int
    repeated_keys: int
    surplus_rows: int


def first_per_key(
    df: DataFrame, key: str, order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order`` and dropping null keys.

    Spark plans this as a window group limit before and after the shuffle. Each input partition emits
    one row per key, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (
        df.filter(col(key).isNotNull())
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def apply_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the columns listed in ``types`` and normalize the remaining string columns as free text.

    Columns missing from ``df`` are ignored. Values that cannot be cast become null, so the schema
    never depends on the data. A column mapped to ``StringType`` is categorical: its case and
    whitespace are preserved, and it is tagged for :func:`category_columns`.
    """
    conversions = {}
    for field in df.schema:
        target_type = types.get(field.name)
        is_string = isinstance(field.dataType, StringType)
        if target_type is None and is_string:
            conversions[field.name] = normalize_text(field.name)
        elif target_type not in (None, field.dataType):
            value = col(field.name)
            conversions[field.name] = (
                parse_as(trim(value), target_type)
                if is_string
                else value.try_cast(target_type)
            )
    typed_df = df.withColumns(conversions)
    for name in df.columns:
        if isinstance(types.get(name), StringType):
            typed_df = typed_df.withMetadata(name, {"category": True})
    return typed_df


def category_columns(df: DataFrame) -> list[str]:
    """Return the columns that :func:`apply_types` tagged as categorical."""
    return [field.name for field in df.schema if field.metadata.get("category")]


def find_duplicate_or_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a materialized table of duplicate or null keys with their ``row_count``. Only keys are shuffled."""
    return materialize(
        _count_rows_per_key(df, key).filter(isnull(key) | (col("row_count") > 1))
    )


def split_by_key_uniqueness(
    df: DataFrame, key: str, invalid_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed to be unique and all remaining rows.

    ``invalid_keys`` is the output of :func:`find_duplicate_or_null_keys`. The remaining rows are those with
    duplicate or null keys, plus a few Bloom filter false positives. Each output scans ``df``.
    """
    might_be_invalid = bloom_might_contain(invalid_keys, key)
    return df.filter(~might_be_invalid), df.filter(might_be_invalid)


def key_report(
    df: DataFrame, key: str, invalid_keys: DataFrame | None = None
) -> KeyReport:
    """Count null-key rows, duplicate keys, and duplicate rows beyond the first for each key.

    Pass the output of :func:`find_duplicate_or_null_keys` as ``invalid_keys`` to avoid recounting the keys.
    """
    key_counts = (
        _count_rows_per_key(df, key) if invalid_keys is None else invalid_keys
    ).toDF("key", "n")
    totals = key_counts.selectExpr(
        "sum(n) FILTER (WHERE key IS NULL)",
        "count_if(key IS NOT NULL AND n > 1)",
        "sum(n - 1) FILTER (WHERE key IS NOT NULL)",
    )
    return KeyReport(*(count or 0 for count in totals.first()))


def summarize_duplicate_keys(
    df: DataFrame, key: str, order: str = "row_no"
) -> DataFrame:
    """Return ``row_count``, distinct ``versions``, and first and last ``order`` for each non-null duplicate key.

    Counting versions compares every column except ``order``, which shuffles full rows. To limit the shuffle, keys
    are counted first and unique keys are filtered out. Grouping by version first spreads a hot key across tasks.
    """
    first_col = f"first_{order}"
    last_col = f"last_{order}"
    duplicate_keys = find_duplicate_or_null_keys(df, key).filter("row_count > 1")
    versions = (
        df.dropna(subset=[key])
        .groupBy(*(name for name in df.columns if name != order))
        .agg(F.min(order).alias(first_col), F.max(order).alias(last_col))
        .groupBy(key)
        .agg(
            F.count("*").alias("versions"),
            F.min(first_col).alias(first_col),
            F.max(last_col).alias(last_col),
        )
    )
    return bloom_filter_join(versions, duplicate_keys, key).select(
        key, "row_count", "versions", first_col, last_col
    )


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return every row whose non-null key occurs more than once."""
    non_null_df = df.filter(col(key).isNotNull())
    duplicate_keys = non_null_df.groupBy(key).count().filter("count > 1").select(key)
    return salted_join(non_null_df, duplicate_keys, key, "semi").select(*df.columns)


def _count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("row_count"))
