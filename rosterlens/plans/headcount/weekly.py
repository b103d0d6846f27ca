"""The weekly job: load pending reports, rebuild the snapshot and clear the landing folder."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlens.plans.headcount.history import (
    add_to_history,
    append_reports,
    archive_reports,
    merge_reports,
)
from rosterlens.plans.headcount.report_files import (
    read_report_layout,
    list_pending_reports,
)
from rosterlens.plans.headcount.snapshot import build_latest_snapshot
from rosterlens.sources.tables import read_source, read_table, replace_table, table_path
from rosterlens.workspace import Workspace


@dataclass(frozen=True)
class HeadcountTables:
    """The weekly job's output catalog tables, and its inputs as table names or Parquet paths."""

    history: str
    snapshot: str
    timekeeping: str
    calendar: str


def restore_tables(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> HeadcountTables:
    """Restore the exported history from ``data_dir`` into the workspace and return the weekly job's tables."""
    tables = HeadcountTables(
        history=workspace.table("history"),
        snapshot=workspace.table("latest_week"),
        timekeeping=table_path(data_dir, "timekeeping"),
        calendar=table_path(data_dir, "fiscal_calendar"),
    )
    add_to_history(read_table(spark, data_dir, "headcount"), tables.history)
    return tables


def refresh_snapshot(
    spark: SparkSession, tables: HeadcountTables, today: dt.date
) -> DataFrame:
    """Create or replace the snapshot table from the current history."""
    history, *lookups = (
        read_source(spark, source)
        for source in (tables.history, tables.timekeeping, tables.calendar)
    )
    # Time entries use string employee ids, so cast the join key regardless of its type in the report schema.
    history = history.withColumn("employee_id", col("employee_id").cast("string"))
    return replace_table(
        build_latest_snapshot(history, *lookups, today), tables.snapshot
    )


def run_weekly_load(
    spark: SparkSession,
    landing: str,
    tables: HeadcountTables,
    today: dt.date,
    replace_redelivered: bool = False,
    schema_path: str | None = None,
) -> DataFrame:
    """Load all pending reports, refresh the snapshot, archive the files and return the stored snapshot.

    With ``replace_redelivered``, a report replaces the rows previously loaded under its name instead of
    being appended. ``schema_path`` points to a JSON schema that overrides the default. Files are archived
    last, so rerunning after an interruption completes the load without creating duplicates.
    """
    load = merge_reports if replace_redelivered else append_reports
    load_results = load(
        spark,
        list_pending_reports(spark, landing),
        tables.history,
        read_report_layout(spark, schema_path),
    )
    snapshot = refresh_snapshot(spark, tables, today)
    archive_reports(load_results, landing)
    return snapshot
