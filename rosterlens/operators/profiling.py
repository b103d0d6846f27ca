"""Exact column profiling, for checking the data quality of an extract before it is used."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    stddev,
)
from pyspark.sql.types import DataType, DateType, NumericType

from rosterlens.functions.numbers import percent
from rosterlens.operators.positions import number_rows
from rosterlens.operators.reshaping import union_tables, to_long
from rosterlens.sources.tables import create_local_df

_COLUMN_AND_VALUE = ("column_name", "value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, its non-null, null and distinct counts, and min/max for numbers and dates.

    Numeric columns also get a mean and sample standard deviation. Statistics that do not apply to a type are
    null. Columns of the same type share an aggregation, so each is read once and no value is cast to string.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(f"`{field.name}`")
    stats_df = reduce(
        DataFrame.union,
        (
            _compute_column_stats(df, names, data_type)
            for data_type, names in columns_by_type.items()
        ),
    )
    schema_df = create_local_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return schema_df.join(stats_df, "column_name", "left").fillna(
        0, ["present", "missing", "distinct_values"]
    )


def _compute_column_stats(
    df: DataFrame, columns: list[str], data_type: DataType
) -> DataFrame:
    """Compute statistics for columns of one data type. The output schema is the same for every type."""
    numeric_aggs = {
        "min_value": F.min,
        "max_value": F.max,
        "mean": avg,
        "stddev": stddev,
    }
    date_aggs = {"min_date": F.min, "max_date": F.max}
    agg_exprs = [
        (agg_func("value") if isinstance(data_type, base_type) else lit(None))
        .cast(result_type)
        .alias(name)
        for base_type, result_type, aggs in (
            (NumericType, "double", numeric_aggs),
            (DateType, "date", date_aggs),
        )
        for name, agg_func in aggs.items()
    ]
    return (
        df.unpivot([], columns, *_COLUMN_AND_VALUE)
        .groupBy("column_name")
        .agg(
            count("value").alias("present"),
            count_if(isnull("value")).alias("missing"),
            count_distinct("value").alias("distinct_values"),
            *agg_exprs,
        )
    )


def unique_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct values of each table's columns as strings; ``place`` is their sort order, nulls last."""
    long_dfs = {
        name: to_long(df, df.columns, _COLUMN_AND_VALUE, "string")
        for name, df in tables.items()
    }
    distinct_df = union_tables(long_dfs, "table_name").distinct()
    ranked_df = number_rows(
        distinct_df,
        "place",
        order=[asc_nulls_last("value")],
        by=["table_name", "column_name"],
    )
    return ranked_df.selectExpr(
        "table_name", "column_name", "CAST(place AS int)", "value"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value per column; ``place`` ranks from 1 by descending ``frequency``, then by value."""
    counts_df = (
        to_long(df, columns, _COLUMN_AND_VALUE, "string")
        .filter("value IS NOT NULL")
        .groupBy(*_COLUMN_AND_VALUE)
        .agg(count("*").alias("frequency"))
    )
    ranked_df = number_rows(
        counts_df, "place", order=[desc("frequency"), "value"], by=["column_name"]
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def missing_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of employees with a null in each column."""
    return _condition_rates(
        df, {name: col(name).isNull() for name in columns}, "missing", "missing_pct"
    )


def agreement_rates(df: DataFrame, columns: Sequence[str], expected: str) -> DataFrame:
    """Return the count and percentage of employees for whom each column equals ``expected``. Nulls never match."""
    return _condition_rates(
        df,
        {name: col(name) == col(expected) for name in columns},
        "agreeing",
        "agreement_pct",
    )


def _condition_rates(
    df: DataFrame, conditions: Mapping[str, Column], count_col: str, rate_col: str
) -> DataFrame:
    counts_df = df.agg(
        count("*").alias("employees"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return to_long(
        counts_df,
        list(conditions),
        ("column_name", count_col),
        "bigint",
        keep=["employees"],
    ).select(
        "column_name",
        "employees",
        count_col,
        percent(count_col, "employees").alias(rate_col),
    )


def mismatch_summary(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return a one-row summary of mismatches between two columns, over rows where ``left_col`` is not null.

    ``top_answer`` is the mode of the mismatch flag: false on a tie, and null if no rows are compared.
    """
    is_mismatch = ~col(left_col).eqNullSafe(col(right_col))
    return (
        df.filter(col(left_col).isNotNull())
        .agg(count("*").alias("compared"), count_if(is_mismatch).alias("differing"))
        .selectExpr(
            "compared",
            "differing",
            "int(differing > 0) + int(differing < compared) AS unique_answers",
            "if(compared > 0, 2 * differing > compared, NULL) AS top_answer",
            "greatest(differing, compared - differing) AS top_frequency",
        )
    )
