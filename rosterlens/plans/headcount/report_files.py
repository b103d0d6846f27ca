"""Parse and validate weekly report files. Each file is accepted or rejected as a whole."""

from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rosterlens.functions.parsing import INTEGER_PATTERN, null_if_missing, parse_as
from rosterlens.functions.text import column_name, recode
from rosterlens.operators.positions import number_rows
from rosterlens.sources.csv_blocks import read_csv_blocks
from rosterlens.sources.headers import find_column_indices
from rosterlens.sources.schemas import parse_schema, read_schema
from rosterlens.sources.storage import StoredFile, list_files

# Number of title and parameter lines that the HR system writes above the header.
BANNER_LINES = 5
# Columns containing employee names or assessments. These must never be persisted.
SENSITIVE_HEADERS = (
    "Worker",
    "Top Talent?",
    "Hot Skill?",
    "Performance Rating",
    "Potential Rating",
    "Retention Risk",
)
# Columns added during ingestion: load timestamp and source file name.
AUDIT_COLUMNS = ("rec_cre_tms", "src_file_nm")


def history_schema() -> StructType:
    """Return the declared schema of the headcount history table."""
    return parse_schema(
        resources.files(__package__).joinpath("history_schema.json").read_bytes()
    )


class ReportLayout(NamedTuple):
    """Expected report schema. All columns are required if ``complete`` is set, otherwise only non-nullable ones."""

    schema: StructType
    complete: bool = False


def _drop_audit_fields(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name not in AUDIT_COLUMNS])


STANDARD_LAYOUT = ReportLayout(_drop_audit_fields(history_schema()), complete=True)


def read_report_layout(spark: SparkSession, schema_path: str | None) -> ReportLayout:
    """Read a layout from a JSON schema file, or return the standard layout if no path is given.

    Nullable columns in a custom schema are optional, so older and newer reports can be loaded together.
    """
    return (
        ReportLayout(_drop_audit_fields(read_schema(spark, schema_path)))
        if schema_path
        else STANDARD_LAYOUT
    )


def list_pending_reports(spark: SparkSession, landing: str) -> list[StoredFile]:
    """List the top-level CSV files in the landing folder, excluding archived files and incomplete uploads."""
    return list_files(spark, landing, ".csv")


def build_manifest(files: DataFrame) -> DataFrame:
    """Return each file's ``file_name``, ``size_bytes``, ``is_csv`` flag and row number (``place``) in name order."""
    manifest = files.select(
        "file_name", "size_bytes", col("file_name").endswith(".csv").alias("is_csv")
    )
    return number_rows(manifest, "place", order=["file_name"])


def read_report_blocks(spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
    """Read reports as CSV blocks and validate their headers.

    ``names`` is the normalised header with null in place of each sensitive column. ``header_fault`` is
    set if there is no header or a sensitive column is missing, since it could be present under another name.
    """
    missing_headers = array_except(lit(list(SENSITIVE_HEADERS)), "header")
    return read_csv_blocks(spark, files, BANNER_LINES).withColumns(
        {
            "names": transform(
                "header",
                lambda cell: when(~cell.isin(*SENSITIVE_HEADERS), column_name(cell)),
            ),
            "header_fault": when(
                size("header") == 0, coalesce("error", lit("there is no header"))
            ).otherwise(_missing_columns_message(missing_headers)),
        }
    )


def parse_reports(
    spark: SparkSession,
    files: Sequence[StoredFile],
    layout: ReportLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Parse reports into one typed row per record, flagging record and file errors and dropping sensitive columns.

    An empty block produces a row with a null ``record_no``, so every file appears in the output.
    """
    schema = layout.schema
    header_columns = array_compact("names")
    required_columns = lit(
        [field.name for field in schema if layout.complete or not field.nullable]
    ).cast("array<string>")
    known_columns = array_intersect(header_columns, lit(schema.names))
    # Never include the header in the error: if the banner is too short, that line is an employee record.
    header_error = coalesce(
        "header_fault",
        _missing_columns_message(array_except(required_columns, header_columns)),
        when(
            size(header_columns) != size(known_columns),
            "the header has unknown or repeated columns",
        ),
    )
    records = (
        read_report_blocks(spark, files)
        .withColumns(
            {
                "header_fault": header_error,
                "positions": find_column_indices("names", schema.names),
                "width": size("header"),
            }
        )
        .selectExpr(
            "*",
            "posexplode_outer(if(header_fault IS NULL, records, NULL)) AS (index, cells)",
        )
    )
    # Null out records with the wrong field count: a sensitive value may have shifted into any column.
    cells = [
        expr(f"if(size(cells) = width, get(cells, positions[{index}]), NULL)")
        for index in range(len(schema))
    ]
    raw_records = records.select(
        *(null_if_missing(cell).alias(name) for cell, name in zip(cells, schema.names)),
        col("file_name").alias("src_file_nm"),
        "header_fault",
        expr("error IS NOT NULL AS is_unreadable"),
        expr("size(cells) != width AS is_ragged"),
        expr("records_before + index + 1 AS record_no"),
        xxhash64(expr("records_before + index"), *cells).alias("record_hash"),
    )
    typed_columns = {field.name: _cast_field(field) for field in schema}
    return raw_records.withColumns(
        {
            **typed_columns,
            "misfit_column": _first_invalid_column_index(schema, typed_columns),
        }
    )


def validate_reports(records: DataFrame) -> DataFrame:
    """Return one validation result per parsed file: its ``status`` and, unless 'ok', the rejection ``reason``.

    Error statuses in order of precedence are 'bad_header', 'bad_record' and 'bad_date' ('bad_value' for
    non-date columns). ``record_count`` is set only for 'ok' files. ``fingerprint`` is a content hash.
    """
    schema = records.schema[: records.columns.index("src_file_nm")]
    file_stats = records.groupBy("src_file_nm", "header_fault").agg(
        expr("count(record_no) AS records"),
        expr(
            "coalesce(bit_xor(record_hash) FILTER (WHERE record_no IS NOT NULL), 0) AS fingerprint"
        ),
        expr("any(is_unreadable) AS is_unreadable"),
        expr("min(record_no) FILTER (WHERE is_ragged) AS ragged_record"),
        expr(
            "min(record_no) FILTER (WHERE misfit_column IS NOT NULL) AS misfit_record"
        ),
        expr(
            "min_by(misfit_column, record_no) FILTER (WHERE misfit_column IS NOT NULL) AS misfit_column"
        ),
    )
    error_messages = {
        index: f"{field.name} is not a valid {field.dataType.typeName()}"
        for index, field in enumerate(schema)
    }
    reason = coalesce(
        "header_fault",
        expr("if(is_unreadable, 'the records are not well-formed UTF-8 CSV', NULL)"),
        expr(
            "concat('record ', ragged_record, ' does not have as many cells as the header')"
        ),
        concat(
            expr("concat('record ', misfit_record, ': ')"),
            recode("misfit_column", error_messages),
        ),
    )
    date_indices = [
        index
        for index, field in enumerate(schema)
        if isinstance(field.dataType, DateType)
    ]
    status = (
        when(isnotnull("header_fault"), "bad_header")
        .when(expr("is_unreadable OR ragged_record IS NOT NULL"), "bad_record")
        .when(col("misfit_column").isin(date_indices), "bad_date")
        .when(isnotnull("misfit_column"), "bad_value")
        .otherwise("ok")
    )
    return file_stats.withColumns({"status": status, "reason": reason}).selectExpr(
        "src_file_nm",
        "status",
        "if(status = 'ok', records, NULL) AS record_count",
        "reason",
        "fingerprint",
    )


def _cast_field(field: StructField) -> Column:
    """Cast a string column to the field's type. Reports are machine-generated, so integers must be plain digits."""
    raw_value = col(field.name)
    if isinstance(field.dataType, IntegralType):
        return when(
            raw_value.rlike(INTEGER_PATTERN), raw_value.try_cast(field.dataType)
        )
    return parse_as(raw_value, field.dataType)


def _missing_columns_message(absent: Column) -> Column:
    return when(
        size(absent) > 0, concat(lit("the header lacks "), array_join(absent, ", "))
    )


def _first_invalid_column_index(
    schema: StructType, typed_columns: dict[str, Column]
) -> Column:
    """Return the index of the first column that fails its cast or is missing a required value."""
    invalid_indices = [
        when(
            typed_columns[field.name].isNull()
            & (isnotnull(field.name) | (not field.nullable)),
            index,
        )
        for index, field in enumerate(schema)
        if not (field.nullable and isinstance(field.dataType, StringType))
    ]
    return coalesce(*invalid_indices, lit(None).cast("int"))
