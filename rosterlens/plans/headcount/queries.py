"""Headcount jobs and reports that read from a data folder and write to a fresh workspace."""

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from rosterlens.plans import EXPORT_DATE
from rosterlens.plans.headcount import history, snapshot, summaries
from rosterlens.plans.headcount.report_files import (
    read_report_layout,
    history_schema,
    validate_reports,
    build_manifest,
    parse_reports,
    list_pending_reports,
)
from rosterlens.plans.headcount.talent import build_talent_metrics
from rosterlens.plans.headcount.weekly import restore_tables, run_weekly_load
from rosterlens.sources import storage
from rosterlens.sources.copies import copy_table
from rosterlens.sources.csv_files import load_csv, write_csv
from rosterlens.sources.landing import list_landed_files, restore_folder
from rosterlens.sources.tables import (
    append_table,
    read_table,
    read_tables,
    replace_table,
    table_path,
)
from rosterlens.workspace import Workspace, materialize

SNAPSHOT_INPUTS = ("headcount", "timekeeping", "fiscal_calendar")
EXTENDED_SCHEMA = "extended_report_schema.json"


def weekly_headcount(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Write and return the latest week's active distribution-centre staff, with shift, category and flags."""
    latest_snapshot = snapshot.build_latest_snapshot(
        *read_tables(spark, data_dir, *SNAPSHOT_INPUTS), today
    )
    return replace_table(
        latest_snapshot, Workspace(spark, "headcount").table("latest_week")
    )


def headcount_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a point-in-time snapshot for every report date in the history."""
    table = Workspace(spark, "headcount").table("snapshots")
    return snapshot.backfill_snapshots(
        *read_tables(spark, data_dir, *SNAPSHOT_INPUTS), table
    )


def headcount_dashboard(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Return the latest headcount per cost centre, category and shift, with new-hire, gender and leave counts."""
    return summaries.build_dashboard(
        snapshot.build_latest_snapshot(
            *read_tables(spark, data_dir, *SNAPSHOT_INPUTS), today
        )
    )


def headcount_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active headcount per cost centre and week, with arrivals and departures since the previous report."""
    return summaries.compute_movement(
        *read_tables(spark, data_dir, "headcount", "fiscal_calendar")
    )


def talent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each division's weekly hiring, promotion and turnover table, and return the combined table."""
    prefix = Workspace(spark, "talent").table("talent_metrics_")
    return build_talent_metrics(
        *read_tables(spark, data_dir, "headcount", "colleagues", "cost_centers"), prefix
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level files in the headcount landing folder with their sizes, numbered in name order."""
    return build_manifest(materialize(list_landed_files(spark, data_dir, "headcount")))


def headcount_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed report and return its status and, if valid, its record count."""
    landing = _restore_landing_folder(spark, data_dir, Workspace(spark, "headcount"))
    results = validate_reports(
        parse_reports(spark, list_pending_reports(spark, landing))
    )
    return results.select("src_file_nm", "status", "record_count")


def headcount_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed reports into an empty history table, quarantine invalid ones, and return the table."""
    workspace = Workspace(spark, "headcount")
    return history.ingest_reports(
        spark,
        _restore_landing_folder(spark, data_dir, workspace),
        workspace.table("history"),
    )


def report_load_own_schema(
    spark: SparkSession, data_dir: str, schema_path: str | None = None
) -> DataFrame:
    """Load the landed reports using a JSON schema file (default: the extended layout) and return the history.

    The extended layout has numeric employee IDs, requires the report date, and allows seven additional columns.
    """
    workspace = Workspace(spark, "headcount")
    if schema_path is None:
        schema_path = workspace.path(EXTENDED_SCHEMA)
        storage.write_bytes(
            schema_path,
            resources.files(__package__).joinpath(EXTENDED_SCHEMA).read_bytes(),
        )
    layout = read_report_layout(spark, schema_path)
    return history.ingest_reports(
        spark,
        _restore_landing_folder(spark, data_dir, workspace),
        workspace.table("history"),
        layout,
    )


def headcount_load_and_refresh(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Run the weekly pipeline end to end on the exported history and return the refreshed snapshot."""
    workspace = Workspace(spark, "headcount")
    return run_weekly_load(
        spark,
        _restore_landing_folder(spark, data_dir, workspace),
        restore_tables(spark, data_dir, workspace),
        today,
    )


def headcount_redelivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed reports into the exported history by file name and return the resulting per-file counts."""
    workspace = Workspace(spark, "headcount")
    table = restore_tables(spark, data_dir, workspace).history
    merge_results = history.merge_reports(
        spark,
        list_pending_reports(
            spark, _restore_landing_folder(spark, data_dir, workspace)
        ),
        table,
    )
    return history.summarize_by_file(spark.table(table), merge_results)


def csv_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to CSV, reload it into a table using the declared schema, and return the table."""
    workspace = Workspace(spark, "headcount")
    export_dir = workspace.path("history_csv")
    write_csv(read_table(spark, data_dir, "headcount"), export_dir)
    return append_table(
        load_csv(spark, export_dir, history_schema()), workspace.table("history")
    )


def table_copy(
    spark: SparkSession, data_dir: str, table: str = "timekeeping"
) -> DataFrame:
    """Copy a table (default: timekeeping) into the catalog and read it back by name."""
    return copy_table(
        spark, table_path(data_dir, table), Workspace(spark, "copies").table(table)
    )


def _restore_landing_folder(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> str:
    return restore_folder(spark, data_dir, "headcount", workspace.path("landing"))
