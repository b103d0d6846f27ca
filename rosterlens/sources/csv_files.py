"""CSV exports, strict loads, and permissive reads of manually created extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    get,
    length,
    lit,
    posexplode,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import DataType, DateType, StructType

from rosterlens.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    null_if_missing,
    parse_as,
)
from rosterlens.sources.csv_blocks import read_csv_blocks
from rosterlens.sources.folders import publishing
from rosterlens.sources.headers import find_column_indices, headers_to_column_names
from rosterlens.sources.storage import list_files
from rosterlens.workspace import observe_row_count

# Use RFC 4180 quoting, and preserve leading/trailing whitespace and microsecond precision.
DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark reads a multiline CSV file in a single task, so limit the size of exported files.
RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> int:
    """Publish ``df`` as CSV files with headers and return the row count.

    Sort order is preserved when the files are read in name order.
    """
    df, get_row_count = observe_row_count(df)
    with publishing(df.sparkSession, folder, ".csv") as staging_folder:
        df.write.options(
            **DIALECT, **_TIME_FORMATS, maxRecordsPerFile=RECORDS_PER_FILE
        ).csv(staging_folder, mode="append")
    return get_row_count()


def load_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Load a folder's CSV files with strict schema validation.

    Reading fails on mismatched headers, records with too few or too many cells, type mismatches
    and nulls in required columns. Empty cells are read as null.
    """
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "pathGlobFilter": "*.csv",
    }
    df = spark.read.options(**DIALECT, **strict_options).csv(folder, schema)
    required_columns = [field.name for field in schema if not field.nullable]
    return df.withColumns(
        {
            name: coalesce(name, raise_error(lit(f"required column {name} is empty")))
            for name in required_columns
        }
    )


def read_extracts(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a folder's CSV files, map them to ``schema`` by header, and add ``src_file_nm`` and ``record_no``.

    Absent cells, missing values and values that fail to parse become null. Extra cells are ignored.
    """
    records_df = (
        _read_blocks_strict(spark, folder)
        .withColumn("names", headers_to_column_names("header", renames))
        .withColumn("positions", find_column_indices("names", schema.names))
        .select(
            "file_name",
            "positions",
            "records_before",
            posexplode("records").alias("index", "cells"),
        )
    )
    # Separate projections extract each cell once and keep the generated code small enough for the JIT compiler.
    cell_columns = [f"cell_{index}" for index in range(len(schema))]
    return (
        records_df.withColumns(
            {
                name: expr(f"get(cells, get(positions, {index}))")
                for index, name in enumerate(cell_columns)
            }
        )
        .withColumns({name: null_if_missing(col(name)) for name in cell_columns})
        .select(
            *(
                parse_as(col(name), field.dataType).alias(field.name)
                for name, field in zip(cell_columns, schema)
            ),
            col("file_name").alias("src_file_nm"),
            expr("records_before + index + 1").alias("record_no"),
        )
    )


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type that fits all values for each distinct header in a folder's CSV files.

    The candidate types are bigint, double, date and string. ``present`` and ``missing`` hold the cell counts.
    """
    return _infer_types_with_overflow(spark, folder).drop("overflows")


def _infer_types_with_overflow(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types, with an ``overflows`` flag for columns containing an integer that exceeds 64 bits."""
    cells_df = (
        _read_blocks_strict(spark, folder)
        .select("header", explode_outer("records").alias("cells"))
        .select("cells", posexplode("header").alias("position", "column_name"))
        .select(
            "column_name",
            col("cells").isNotNull().alias("is_record"),
            null_if_missing(get("cells", "position")).alias("text"),
        )
    )
    text = col("text")
    cell_type = (
        when(text.isNull(), when(col("is_record"), "missing"))
        .when(text.rlike(INTEGER_PATTERN), "bigint")
        .when(text.rlike(DECIMAL_PATTERN), "double")
        .when(parse_as(text, DateType()).isNotNull(), "date")
        .otherwise("string")
    )
    overflows = (length(text) > 18) & text.try_cast("bigint").isNull()
    type_counts_df = cells_df.groupBy("column_name", cell_type.alias("kind")).agg(
        count("*").alias("cells"), bool_or(overflows).alias("overflows")
    )
    return (
        type_counts_df.groupBy("column_name")
        .agg(
            expr(
                "sort_array(collect_set(kind) FILTER (WHERE kind != 'missing')) AS kinds"
            ),
            expr("sum(if(kind != 'missing', cells, 0)) AS present"),
            expr("sum(if(kind = 'missing', cells, 0)) AS missing"),
            expr("any(overflows AND kind = 'bigint') AS overflows"),
        )
        .select(
            "column_name",
            when(size("kinds") == 1, get("kinds", 0))
            .when(col("kinds") == lit(["bigint", "double"]), "double")
            .otherwise("string")
            .alias("inferred_type"),
            "present",
            "missing",
            "overflows",
        )
    )


def read_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files with a schema inferred from all rows, using the sorted headers as column names.

    Columns containing an integer that exceeds 64 bits, such as a long card number, stay strings to avoid precision loss.
    """
    schema = StructType()
    for column in sorted(_infer_types_with_overflow(spark, folder).collect()):
        schema.add(
            column.column_name,
            DataType.fromDDL("string" if column.overflows else column.inferred_type),
        )
    return read_extracts(
        spark, folder, schema, renames={name: name for name in schema.names}
    )


def _read_blocks_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files as blocks, failing the job on parse errors instead of dropping records."""
    blocks_df = read_csv_blocks(spark, list_files(spark, folder, ".csv"))
    return blocks_df.withColumn(
        "records",
        expr("if(error IS NULL, records, raise_error(file_name || ': ' || error))"),
    )
