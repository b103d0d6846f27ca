"""Ingestion of manually delivered staff files: demographic CSV extracts and pay-review workbooks."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rosterlens.functions.text import normalize_text
from rosterlens.operators.cleaning import first_per_key
from rosterlens.operators.positions import number_rows
from rosterlens.sources.csv_files import read_extracts
from rosterlens.sources.folders import REJECTED, move_to_subfolders
from rosterlens.sources.inferred_workbooks import (
    InferredColumn,
    infer_columns,
    build_typed_rows,
)
from rosterlens.sources.schemas import validate_completeness, get_header_mapping
from rosterlens.sources.tables import replace_table
from rosterlens.sources.workbooks import (
    require_readable,
    scan_workbooks,
    read_workbook_chunks,
)
from rosterlens.workspace import materialize

EXTRACT_SCHEMA = """
    id_win bigint, hire_date date, terminated string, termination_date date, base_pay double,
    weekly_hours double, fte double, is_union string, job_function string,
    supervisory_org_subtype string, salary_continuance date"""
# Column name overrides for extract headers. All other headers are just normalized.
EXTRACT_RENAMES = {
    "ID - Win": "id_win",
    "Total Base Pay - Amount": "base_pay",
    "Scheduled Weekly Hours": "weekly_hours",
    "Union?": "is_union",
    "Job Functions": "job_function",
}

PAY_REVIEW_SCHEMA = """
    employee_id bigint, grade string, area string, performance string, received_adjustment int,
    adjustment_diff double, annualized_rate double, effective_date date"""
# Column name overrides for workbook headers. All other headers are just normalized.
PAY_REVIEW_RENAMES = {
    "Management Board": "area",
    "Current Annualized Rate": "annualized_rate",
}


def load_extracts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Overwrite ``table`` with each employee's first record, ordered by file name and then record number."""
    extracts_df = read_extracts(
        spark, folder, StructType.fromDDL(EXTRACT_SCHEMA), EXTRACT_RENAMES
    )
    deduped_df = first_per_key(
        extracts_df, "id_win", order=["src_file_nm", "record_no"]
    )
    return replace_table(
        deduped_df.withColumn("job_function", normalize_text("job_function")), table
    )


def load_pay_reviews(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Overwrite ``table`` with the workbook rows that have an employee id, which filters out notes and totals.

    Unreadable workbooks are quarantined in the ``Rejected`` subfolder, along with the rejection reason.
    """
    df = materialize(
        scan_workbooks(
            spark, folder, StructType.fromDDL(PAY_REVIEW_SCHEMA), PAY_REVIEW_RENAMES
        )
    )
    saved_df = replace_table(df.filter("employee_id IS NOT NULL").drop("error"), table)
    _quarantine_unreadable_files(
        df.withColumnRenamed("src_file_nm", "file_name"), folder
    )
    return saved_df


def load_inferred_workbooks(
    spark: SparkSession, folder: str, table: str
) -> list[InferredColumn]:
    """Overwrite ``table`` with all workbook rows in ``folder`` and return the inferred columns.

    Column names come from the workbook headers. Total rows and duplicates are retained. Unreadable workbooks
    are quarantined in the ``Rejected`` subfolder, along with the rejection reason.
    """
    chunks_df = materialize(read_workbook_chunks(spark, folder))
    columns = infer_columns(chunks_df)
    replace_table(build_typed_rows(chunks_df, columns), table)
    _quarantine_unreadable_files(chunks_df, folder)
    return columns


def import_rows(
    spark: SparkSession,
    folder: str,
    file_format: Literal["csv", "xlsx"],
    schema: StructType,
    table: str,
) -> DataFrame:
    """Overwrite ``table`` with all rows from the files in ``folder``, as input for the attrition analysis.

    Rows are not cleaned or filtered. An unreadable file or a missing value in a required column fails the import.
    ``row_no`` is ordered by file name and position in the file, so downstream jobs can find an employee's first row.
    """
    if file_format == "csv":
        df = read_extracts(spark, folder, schema, get_header_mapping(schema))
        order_column = "record_no"
    else:
        df = require_readable(
            scan_workbooks(spark, folder, schema, get_header_mapping(schema))
        )
        order_column = "sheet_row"
    df = materialize(df)
    validate_completeness(df, schema, folder)
    numbered_df = number_rows(df, "row_no", order=["src_file_nm", order_column])
    return replace_table(numbered_df.select("row_no", *schema.names), table)


def _quarantine_unreadable_files(scanned_df: DataFrame, folder: str) -> None:
    unreadable_df = scanned_df.filter("error IS NOT NULL").withColumnRenamed(
        "error", "reason"
    )
    move_to_subfolders(unreadable_df.withColumn("subfolder", lit(REJECTED)), folder)
