"""Combine a folder of workbooks into one DataFrame, using their headers and inferring types from all cells."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    inline,
    inline_outer,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType

from rosterlens.sources.sheet_xml import DATE, NUMBER
from rosterlens.sources.workbooks import select_cells_by_header, cast_cell

# Candidate types, ordered from narrowest to most general.
TYPES = ("bigint", "double", "date", "string")
ROW_LOCATION_COLUMNS = ("src_file_nm", "sheet_row")


class InferredColumn(NamedTuple):
    """A header, its inferred type and its column name, which gets a numeric suffix on a case-insensitive collision."""

    header: str
    inferred_type: str
    name: str


def infer_columns(sheets_df: DataFrame) -> list[InferredColumn]:
    """Infer the narrowest type that fits all cells for each distinct header in the parsed workbooks, sorted by header.

    Numeric strings are treated as numbers, and date-formatted numbers as dates. Empty columns default to string.
    """
    cells_df = (
        sheets_df.select("header", inline_outer("rows"))
        .select("header", "cells", explode(array_distinct("header")).alias("title"))
        .select(
            "title", expr("get(cells, int(array_position(header, title)) - 1) AS cell")
        )
        .filter(col("title") != "")
    )
    cell = col("cell")
    type_candidates = (
        when(
            bool_and(
                when(_is_present(cell), _try_cast_cell(cell, type_name).isNotNull())
            ),
            type_name,
        )
        for type_name in TYPES[:-1]
    )
    columns = []
    used_names = set(ROW_LOCATION_COLUMNS)
    for header, inferred_type in sorted(
        cells_df.groupBy("title")
        .agg(coalesce(*type_candidates, lit("string")))
        .collect()
    ):
        name, suffix = header, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{header} ({suffix})"
        used_names.add(name.lower())
        columns.append(InferredColumn(header, inferred_type, name))
    return columns


def build_typed_rows(sheets_df: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    """Return ``src_file_nm``, ``sheet_row`` and one typed column per header, dropping rows with no value under any header."""
    rows_df, cells = select_cells_by_header(
        sheets_df.filter("error IS NULL"),
        col("header"),
        [column.header for column in columns],
    )
    values = (
        _try_cast_cell(cell, column.inferred_type).alias(column.name)
        for cell, column in zip(cells, columns)
    )
    return rows_df.filter(
        array_contains(array(lit(False), *map(_is_present, cells)), True)
    ).select(*ROW_LOCATION_COLUMNS, *values)


def unpivot_cells(df: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    """Unpivot :func:`build_typed_rows` output to a fixed schema with one row per cell and one value column per type."""
    struct_ddl = ", ".join(
        [
            "column_name string",
            "inferred_type string",
            *(f"{type_name}_value {type_name}" for type_name in TYPES),
        ]
    )

    def build_cell_struct(index: int, column: InferredColumn) -> Column:
        values = (
            col(f"value_{index}") if type_name == column.inferred_type else lit(None)
            for type_name in TYPES
        )
        return struct(lit(column.header), lit(column.inferred_type), *values).cast(
            f"struct<{struct_ddl}>"
        )

    cell_structs = array(
        *(build_cell_struct(*indexed_column) for indexed_column in enumerate(columns))
    ).cast(f"array<struct<{struct_ddl}>>")
    return df.toDF(
        *ROW_LOCATION_COLUMNS, *(f"value_{index}" for index in range(len(columns)))
    ).select(*ROW_LOCATION_COLUMNS, inline(cell_structs))


def _is_present(cell: Column) -> Column:
    return cell["text"] != ""


def _try_cast_cell(cell: Column, type_name: str) -> Column:
    """Cast a cell to ``type_name``, returning null if it is missing or cannot be cast."""
    date = when(cell["kind"] == DATE, cast_cell(cell, DateType()))
    if type_name == "date":
        return date
    if type_name != "string":
        return when(
            date.isNull(),
            cast_cell(cell, LongType() if type_name == "bigint" else DoubleType()),
        )
    number = _try_cast_cell(cell, "double")
    digits = coalesce(
        cell["text"].try_cast("decimal(38, 0)").cast("string"),
        format_string("%.0f", number),
    )
    integer_text = coalesce(
        _try_cast_cell(cell, "bigint").cast("string"),
        when(F.abs(number) >= 2.0**63, digits),
    )
    return coalesce(
        date.cast("string"),
        when(cell["kind"] == NUMBER, integer_text),
        nullif(cell["text"], lit("")),
    )
