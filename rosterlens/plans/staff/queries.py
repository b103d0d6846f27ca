"""Staff record queries over the tables in a data directory."""

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from rosterlens.operators.cleaning import find_duplicate_or_null_keys, key_report
from rosterlens.plans import EXPORT_DATE
from rosterlens.plans.staff import files, records
from rosterlens.sources.csv_files import infer_column_types, read_inferred
from rosterlens.sources.inferred_workbooks import unpivot_cells
from rosterlens.sources.landing import restore_folder
from rosterlens.sources.tables import read_table
from rosterlens.sources.workbooks import read_workbooks, write_workbooks
from rosterlens.workspace import Workspace

log = logging.getLogger(__name__)


def clean_colleagues(
    spark: SparkSession,
    data_dir: str,
    types: Mapping[str, DataType] = records.COLLEAGUE_TYPES,
) -> DataFrame:
    """Deduplicate the demographic extract to one typed, normalized row per employee. Log null and duplicate ids."""
    colleagues_df = read_table(spark, data_dir, "colleagues")
    key_issues_df = find_duplicate_or_null_keys(colleagues_df, "id_win")
    _log_key_issues(colleagues_df, "id_win", "colleagues", key_issues_df)
    return records.clean_staff(colleagues_df, types, key_issues_df)


def clean_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the past pay round, keeping each employee's first row unchanged. Log null and duplicate ids."""
    past_df = read_table(spark, data_dir, "past_adjustments")
    _log_key_issues(past_df, "employee_id", "past_adjustments")
    return records.deduplicate_pay_round(past_df)


def tenure_and_age(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Return each employee's termination flag, tenure, age and promotion flag as of their exit date or ``today``."""
    staff_df = records.with_service_columns(
        records.staff(read_table(spark, data_dir, "colleagues")), today
    )
    return staff_df.select(*records.SERVICE_COLUMNS)


def recent_year_turnover(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Count hires and leavers in the current and previous two calendar years."""
    return records.compute_yearly_turnover(
        records.staff(read_table(spark, data_dir, "colleagues")), today
    )


def extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed demographic extracts into a table with one typed row per employee."""
    workspace = Workspace(spark, "extracts")
    folder = restore_folder(spark, data_dir, "extracts", workspace.path("landing"))
    return files.load_extracts(spark, folder, workspace.table("extract_staff"))


def extract_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the landed extracts, using all rows."""
    folder = restore_folder(
        spark, data_dir, "extracts", Workspace(spark, "extracts").path("landing")
    )
    return infer_column_types(spark, folder)


def extract_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed extract records with their source headers and inferred types, for initial exploration."""
    folder = restore_folder(
        spark, data_dir, "extracts", Workspace(spark, "extracts").path("landing")
    )
    return read_inferred(spark, folder)


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed pay-review workbooks into one typed table."""
    workspace = Workspace(spark, "pay_reviews")
    folder = restore_folder(spark, data_dir, "adjustments", workspace.path("landing"))
    return files.load_pay_reviews(spark, folder, workspace.table("pay_reviews"))


def workbook_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed workbooks with an inferred schema and unpivot the table to one row per cell."""
    workspace = Workspace(spark, "pay_reviews")
    folder = restore_folder(spark, data_dir, "adjustments", workspace.path("landing"))
    table = workspace.table("sheets")
    columns = files.load_inferred_workbooks(spark, folder, table)
    return unpivot_cells(spark.table(table), columns)


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current pay round to workbooks partitioned by business area, then read them back."""
    current_df = read_table(spark, data_dir, "current_adjustments")
    folder = Workspace(spark, "area_workbooks").path("current_adjustments")
    write_workbooks(current_df, folder, by="area")
    return read_workbooks(spark, folder, current_df.schema)


def _log_key_issues(
    df: DataFrame, key: str, table: str, key_issues_df: DataFrame | None = None
) -> None:
    report = key_report(df, key, key_issues_df)
    log.log(
        logging.WARNING if any(report) else logging.INFO,
        "%s: %d rows have no id; %d ids repeat, in %d further rows",
        table,
        *report,
    )
