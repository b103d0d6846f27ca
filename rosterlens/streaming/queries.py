"""Queries that run the incremental jobs by replaying a data folder.

The input is split into several deliveries. After each one, the job resumes from its checkpoint and stops
once it has caught up, simulating scheduled runs. Each query returns the table that the job maintains.
"""

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlens.plans import EXPORT_DATE
from rosterlens.plans.attrition.risk import FEATURES, Cohort
from rosterlens.plans.attrition.study import MODEL_FILE
from rosterlens.plans.headcount.history import read_history
from rosterlens.plans.headcount.weekly import restore_tables
from rosterlens.plans.pay.cohort import past_cohort
from rosterlens.sources.landing import read_landed_files, restore_files
from rosterlens.sources.tables import read_table, read_tables
from rosterlens.streaming import awards, departments, reports, scoring
from rosterlens.streaming.replay import split_into_deliveries
from rosterlens.workspace import Workspace

# Replayed reports land before the job starts, so a short wait is enough.
REPLAY_WAIT_SECONDS = 5


def stream_report_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each weekly report as it lands and return the header and counts of every prepared file."""
    workspace = Workspace(spark, "prepare")
    prepared_dir = workspace.path("prepared")
    checkpoint = workspace.path("checkpoint")
    log_table = workspace.table("preparations")
    files_df = read_landed_files(spark, data_dir, "headcount").filter(
        col("file_path").rlike(r"\Aheadcount/[^/]*\.csv\z")
    )
    for landing_dir in _land_reports(files_df, workspace):
        reports.run_report_preparation(
            spark, landing_dir, prepared_dir, log_table, checkpoint, REPLAY_WAIT_SECONDS
        )
    return (
        spark.table(log_table)
        .filter("reason IS NULL")
        .select("src_file_nm", "header", "record_count", "missing_cells")
    )


def stream_headcount_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each weekly report exactly once into a new history table as it lands, and return the history."""
    workspace = Workspace(spark, "headcount")
    history_table = workspace.table("history")
    for landing_dir in _land_reports(
        read_landed_files(spark, data_dir, "headcount"), workspace
    ):
        reports.run_history_ingest(
            spark, landing_dir, history_table, workspace.path("checkpoint")
        )
    return read_history(spark, history_table)


def stream_snapshot_refresh(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Add reports to the exported history as they land, rebuild the snapshot each time, and return the snapshot."""
    workspace = Workspace(spark, "headcount")
    tables = restore_tables(spark, data_dir, workspace)
    for landing_dir in _land_reports(
        read_landed_files(spark, data_dir, "headcount"), workspace
    ):
        reports.run_snapshot_refresh(
            spark, landing_dir, tables, workspace.path("checkpoint"), today
        )
    return spark.table(tables.snapshot)


def stream_latest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay time entries in load order and return each employee's departments on their latest day."""
    workspace = Workspace(spark, "departments")
    table = workspace.table("latest_department")
    for landing_dir in _land_rows(
        spark, data_dir, "timekeeping", "rec_cre_tms", workspace
    ):
        departments.run_latest_department(
            spark, landing_dir, table, workspace.path("checkpoint")
        )
    return spark.table(table).drop("bucket")


def stream_award_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay baskets and scans in load order and return the award points per wallet, day and scan code."""
    workspace = Workspace(spark, "awards")
    totals_table = workspace.table("award_points")
    identities_df = read_table(spark, data_dir, "identities")
    feeds = (
        _land_rows(spark, data_dir, table, "rec_cre_tms", workspace)
        for table in ("baskets", "scans")
    )
    for baskets_dir, scans_dir in zip(*feeds, strict=True):
        awards.run_award_points(
            spark,
            baskets_dir,
            scans_dir,
            identities_df,
            totals_table,
            workspace.path("checkpoint"),
        )
    return spark.table(totals_table).drop("week")


def stream_cohort_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the attrition model, then score the current round's rows as they arrive."""
    workspace = Workspace(spark, "scoring")
    model_path = workspace.path(MODEL_FILE)
    table = workspace.table("scores")
    training_df = past_cohort(
        *read_tables(spark, data_dir, "past_adjustments", "colleagues")
    )
    Cohort(training_df.select("employee_id", "terminated", *FEATURES)).train().save(
        spark, model_path
    )
    for landing_dir in _land_rows(
        spark, data_dir, "current_adjustments", "row_no", workspace
    ):
        scoring.run_cohort_scoring(
            spark, landing_dir, model_path, table, workspace.path("checkpoint")
        )
    return spark.table(table)


def _land_reports(files_df: DataFrame, workspace: Workspace) -> Iterator[str]:
    """Restore the files one delivery at a time, yielding the headcount landing folder after each."""
    landing_root = workspace.path("landing")
    first_df, *remaining_dfs = split_into_deliveries(files_df, "arrived_at")
    for delivery_df in [
        first_df,
        *(delivery_df for delivery_df in remaining_dfs if not delivery_df.isEmpty()),
    ]:
        restore_files(delivery_df, landing_root)
        yield f"{landing_root}/headcount"


def _land_rows(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival_col: str,
    workspace: Workspace,
) -> Iterator[str]:
    """Append a table's rows to a landing folder one delivery at a time, yielding the folder after each."""
    landing_dir = workspace.path(f"arrivals/{table}")
    for delivery_df in split_into_deliveries(
        read_table(spark, data_dir, table), arrival_col
    ):
        delivery_df.write.parquet(landing_dir, mode="append")
        yield landing_dir
