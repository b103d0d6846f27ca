"""Ingest report files into the headcount history table, which is partitioned by report date.

A history table supports only one writer at a time. Every step is safe to retry after a failure. Batches have
a bounded file count, so validation results can be broadcast and no report is shuffled into a single task.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    localtimestamp,
    when,
)

from rosterlens.plans.headcount.report_files import (
    AUDIT_COLUMNS,
    STANDARD_LAYOUT,
    ReportLayout,
    validate_reports,
    parse_reports,
    list_pending_reports,
)
from rosterlens.sources.folders import (
    PROCESSED,
    REJECTED,
    move_to_subfolders,
    in_batches,
)
from rosterlens.sources.partitions import (
    isin_null_safe,
    finish_pending_rewrite,
    rewrite_partitions,
)
from rosterlens.sources.storage import StoredFile
from rosterlens.sources.tables import add_new_columns, append_table, ensure_table
from rosterlens.workspace import materialize, scratch

REPORT_DATE = "report_effective_date"
# Idempotency key for a file delivery.
DELIVERY_COLUMNS = ["src_file_nm", "status", "fingerprint"]


def read_history(
    spark: SparkSession, history: str, layout: ReportLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Read the history table with its columns in declared schema order."""
    return spark.table(history).select(*layout.schema.names, *AUDIT_COLUMNS)


def add_to_history(rows: DataFrame, history: str) -> None:
    """Append rows to the history table, creating it or adding new columns if needed."""
    _prepare_history_table(rows, history)
    append_table(rows, history)


def load_log_table_name(history: str) -> str:
    """Return the name of the table that logs each delivery's validation result and load timestamp."""
    return f"{history}_loads"


def ingest_reports(
    spark: SparkSession,
    landing: str,
    history: str,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Append and archive valid pending reports, quarantine invalid ones, and return the history table."""
    archive_reports(
        append_reports(spark, list_pending_reports(spark, landing), history, layout),
        landing,
    )
    return read_history(spark, history, layout)


def append_reports(
    spark: SparkSession,
    files: Sequence[StoredFile],
    history: str,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Append the records of valid reports exactly once and return the validation results.

    Each delivery is written to the load log, which fixes its load timestamp, before its rows are appended.
    A retry appends only the rows missing from the history for that file name and timestamp: all, some
    or none, depending on where the previous run stopped. New content under an existing file name is a
    new delivery and is appended without replacing the existing rows.
    """
    return _load_in_batches(spark, files, history, layout, _append_batch)


def merge_reports(
    spark: SparkSession,
    files: Sequence[StoredFile],
    history: str,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Upsert valid reports by file name, replacing all of a file's history rows even if the new report is empty.

    Returns the validation results, with ``action`` set to 'replaced' or 'inserted' for valid files. Only
    the affected report date partitions are rewritten.
    """
    return _load_in_batches(spark, files, history, layout, _merge_batch)


def archive_reports(validation_results: DataFrame, landing: str) -> None:
    """Move loaded reports to ``Processed`` and invalid ones to ``Rejected``, with the reason in a sidecar file."""
    subfolder = when(col("status") == "ok", PROCESSED).otherwise(REJECTED)
    move_to_subfolders(
        validation_results.select(
            col("src_file_nm").alias("file_name"),
            subfolder.alias("subfolder"),
            "reason",
        ),
        landing,
    )


def summarize_by_file(history: DataFrame, merge_results: DataFrame) -> DataFrame:
    """Count rows, employees and on-leave rows per file and report date, and add each file's merge action."""
    counts = history.groupBy("src_file_nm", REPORT_DATE).agg(
        count("*").alias("row_count"),
        count_distinct("employee_id").alias("employees"),
        expr("count_if(on_leave = 'Yes') AS on_leave_rows"),
    )
    return counts.join(merge_results, "src_file_nm", "left").selectExpr(
        "src_file_nm",
        REPORT_DATE,
        "coalesce(action, 'kept') AS action",
        "row_count",
        "employees",
        "on_leave_rows",
    )


def _load_in_batches(
    spark: SparkSession,
    files: Sequence[StoredFile],
    history: str,
    layout: ReportLayout,
    store: Callable[[DataFrame, str, ReportLayout], DataFrame],
) -> DataFrame:
    """Parse and ``store`` each batch of files sequentially and return the combined validation results."""
    finish_pending_rewrite(spark, history)
    *earlier_batches, last_batch = in_batches(files)
    results = []
    for batch in earlier_batches:
        with scratch(spark) as keep:
            results.append(
                keep(
                    store(
                        materialize(parse_reports(spark, batch, layout)),
                        history,
                        layout,
                    )
                )
            )
    return reduce(
        DataFrame.union,
        results,
        store(materialize(parse_reports(spark, last_batch, layout)), history, layout),
    )


def _append_batch(records: DataFrame, history: str, layout: ReportLayout) -> DataFrame:
    spark = records.sparkSession
    results = validate_reports(records)
    log_table = load_log_table_name(history)
    if spark.catalog.tableExists(log_table):
        results = results.join(
            spark.table(log_table).selectExpr(
                *DELIVERY_COLUMNS, "rec_cre_tms AS logged_at"
            ),
            DELIVERY_COLUMNS,
            "left",
        )
    else:
        results = results.withColumn("logged_at", lit(None).cast("timestamp_ntz"))
    results = materialize(
        results.withColumn("rec_cre_tms", coalesce("logged_at", localtimestamp()))
    )
    append_table(results.filter("logged_at IS NULL").drop("logged_at"), log_table)

    rows = _build_history_rows(records, results, layout)
    retried_files = results.filter("status = 'ok' AND logged_at IS NOT NULL").select(
        *AUDIT_COLUMNS
    )
    if spark.catalog.tableExists(history) and not retried_files.isEmpty():
        loaded_rows = spark.table(history).join(
            broadcast(retried_files), list(AUDIT_COLUMNS), "semi"
        )
        rows = rows.exceptAll(loaded_rows.to(rows.schema))
    add_to_history(rows, history)
    return results.select(*DELIVERY_COLUMNS, "record_count", "reason", "rec_cre_tms")


def _merge_batch(records: DataFrame, history: str, layout: ReportLayout) -> DataFrame:
    results = materialize(
        validate_reports(records).withColumn("rec_cre_tms", localtimestamp())
    )
    new_rows = _build_history_rows(records, results, layout)
    _prepare_history_table(new_rows, history)

    existing_rows = records.sparkSession.table(history)
    valid_files = broadcast(results.filter("status = 'ok'").select("src_file_nm"))
    replaced_keys = materialize(
        existing_rows.join(valid_files, "src_file_nm", "semi")
        .select("src_file_nm", REPORT_DATE)
        .distinct()
    )
    # Safe to collect: there is at most one row per calendar day.
    dates = [
        date
        for (date,) in replaced_keys.select(REPORT_DATE)
        .union(new_rows.select(REPORT_DATE))
        .distinct()
        .collect()
    ]
    unchanged_rows = existing_rows.filter(isin_null_safe(REPORT_DATE, dates)).join(
        valid_files, "src_file_nm", "anti"
    )
    rewrite_partitions(
        unchanged_rows.unionByName(new_rows), history, REPORT_DATE, cleared=dates
    )

    replaced_files = replaced_keys.selectExpr(
        "src_file_nm", "'replaced' AS action"
    ).distinct()
    action = expr("if(status = 'ok', coalesce(action, 'inserted'), NULL)")
    return results.join(replaced_files, "src_file_nm", "left").withColumn(
        "action", action
    )


def _prepare_history_table(rows: DataFrame, history: str) -> None:
    ensure_table(
        rows, history, partition_by=[REPORT_DATE] if REPORT_DATE in rows.columns else []
    )
    add_new_columns(rows, history)


def _build_history_rows(
    records: DataFrame, validation_results: DataFrame, layout: ReportLayout
) -> DataFrame:
    audit_values = broadcast(
        validation_results.filter("status = 'ok'").select(*AUDIT_COLUMNS)
    )
    valid_records = records.filter("record_no IS NOT NULL").join(
        audit_values, "src_file_nm"
    )
    return valid_records.select(*layout.schema.names, *AUDIT_COLUMNS)
