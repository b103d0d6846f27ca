"""DataFrame reshaping: unpivot, union, pivot and zero-filled counts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)


def to_long(
    df: DataFrame,
    values: Mapping[str, Column] | Sequence[str],
    output_cols: tuple[str, str],
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and value, so that one aggregation can cover many columns.

    ``values`` are column names or named expressions. ``output_cols`` names the variable column and the
    value column, which is cast to ``value_type``. Nulls are preserved.
    """
    if not isinstance(values, Mapping):
        values = {name: col(name) for name in values}
    return df.unpivot(
        list(keep),
        [value.cast(value_type).alias(name) for name, value in values.items()],
        *output_cols,
    )


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the tables, with a leading ``source_col`` column that identifies each row's source table.

    Columns are matched by name, and missing columns are filled with null.
    """
    labelled_dfs = [
        df.select(lit(label).alias(source_col), "*") for label, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def pivot_mean(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    aliases: Mapping[str, str],
    value_col: str,
) -> DataFrame:
    """Pivot the mean of ``value_col``, with one row per non-null ``index_col`` value.

    ``aliases`` maps levels of ``pivot_col`` to output columns. Other levels are excluded, and empty cells are null.
    """
    level = col(pivot_col)
    return (
        df.filter(col(index_col).isNotNull() & level.isin(list(aliases)))
        .groupBy(index_col)
        .agg(
            *(
                avg(when(level == name, col(value_col))).alias(alias)
                for name, alias in aliases.items()
            )
        )
    )


def count_all_combinations(
    df: DataFrame,
    by: Sequence[str],
    domains: Mapping[str, Sequence],
    output_col: str,
    count: Column | None = None,
) -> DataFrame:
    """Count rows for each observed ``by`` group and every combination of ``domains`` values, filling gaps with 0.

    A row with a null or out-of-domain value is not counted, but its group still appears in the output.
    For pre-aggregated input, pass the sum of the existing counts as ``count``.
    """
    combination = struct(*domains)
    in_domain = reduce(
        Column.__and__,
        (col(column).isin(list(values)) for column, values in domains.items()),
    )
    # The collected list is bounded: each group has at most one count per in-domain combination.
    grid_df = (
        df.groupBy(*by, *domains)
        .agg((F.count("*") if count is None else count).alias("count"))
        .groupBy(*by)
        .agg(
            map_from_entries(
                collect_list(when(in_domain, struct(combination, "count")))
            ).alias("_counts")
        )
    )
    for column, values in domains.items():
        domain_array = lit(list(values)).cast(
            f"array<{df.schema[column].dataType.simpleString()}>"
        )
        grid_df = grid_df.withColumn(column, explode(domain_array))
    return grid_df.select(
        *by,
        *domains,
        coalesce(try_element_at("_counts", combination), lit(0)).alias(output_col),
    )
