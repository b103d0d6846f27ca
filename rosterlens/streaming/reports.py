"""Incremental processing of weekly headcount reports from the landing folder."""

import datetime as dt
import posixpath
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, unix_millis

from rosterlens.plans.headcount.history import append_reports, archive_reports
from rosterlens.plans.headcount.preparing import prepare_reports
from rosterlens.plans.headcount.report_files import (
    STANDARD_LAYOUT,
    ReportLayout,
    list_pending_reports,
)
from rosterlens.plans.headcount.weekly import HeadcountTables, refresh_snapshot
from rosterlens.sources.folders import FILES_PER_BATCH, files_to_df, in_batches
from rosterlens.sources.storage import StoredFile
from rosterlens.sources.tables import append_table
from rosterlens.streaming.runner import arrivals, drain, wait_for
from rosterlens.workspace import scratch

# How long to wait for the week's first report.
WAIT_TIMEOUT_SECONDS = 30_000
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Columns that distinguish a corrected file from the version it replaced.
_FILE_VERSION_COLUMNS = ("size_bytes", "modified_ms")

ReportHandler = Callable[[Sequence[StoredFile]], None]


def run_report_preparation(
    spark: SparkSession,
    landing: str,
    prepared_dir: str,
    log: str,
    checkpoint: str,
    wait_seconds: float = WAIT_TIMEOUT_SECONDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Wait for new reports and write a prepared copy of each, leaving the source files unchanged.

    Each file is recorded in the ``log`` table once it has been prepared or rejected. A prepared file name
    is never reprocessed, and a rejected file is retried once it has changed. Raises ``TimeoutError`` if
    no new report arrives within ``wait_seconds``.
    """

    def filter_new_files(files: Sequence[StoredFile]) -> list[StoredFile]:
        return [
            file
            for batch in in_batches(files, files_per_batch)
            for file in _filter_unprocessed_files(spark, batch, log)
        ]

    def prepare_batch(files: Sequence[StoredFile]) -> None:
        if files := filter_new_files(files):
            versions_df = files_to_df(spark, files).selectExpr(
                "file_name AS src_file_nm", *_FILE_VERSION_COLUMNS
            )
            append_table(
                prepare_reports(spark, files, prepared_dir).join(
                    versions_df, "src_file_nm"
                ),
                log,
            )

    wait_for(
        lambda: filter_new_files(list_pending_reports(spark, landing)),
        f"new report in {landing}",
        wait_seconds,
    )
    _process_available_reports(
        spark, landing, checkpoint, prepare_batch, files_per_batch
    )
    # Spark's file source reads each path only once, so list the folder again to pick up corrected files.
    _process_in_batches(
        spark,
        filter_new_files(list_pending_reports(spark, landing)),
        prepare_batch,
        files_per_batch,
    )


def run_history_ingest(
    spark: SparkSession,
    landing: str,
    history: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    after_append: Callable[[], object] = lambda: None,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> None:
    """Append each landed report to the history table exactly once, and archive or quarantine the file.

    ``after_append`` runs for every batch before its files are moved, so an interruption cannot skip it.
    """

    def ingest_batch(files: Sequence[StoredFile]) -> None:
        validation_results = append_reports(spark, files, history, layout)
        after_append()
        archive_reports(validation_results, landing)

    _process_available_reports(
        spark, landing, checkpoint, ingest_batch, files_per_batch
    )
    # Spark's file source reads each path only once, so a correction that reuses a rejected name is still pending.
    _process_in_batches(
        spark, list_pending_reports(spark, landing), ingest_batch, files_per_batch
    )
    if not spark.catalog.tableExists(history):
        ingest_batch([])


def run_snapshot_refresh(
    spark: SparkSession,
    landing: str,
    tables: HeadcountTables,
    checkpoint: str,
    today: dt.date,
    files_per_batch: int = FILES_PER_BATCH,
    layout: ReportLayout = STANDARD_LAYOUT,
) -> None:
    """Ingest landed reports, and rebuild the latest-week snapshot after every batch."""
    refresh = partial(refresh_snapshot, spark, tables, today)
    run_history_ingest(
        spark, landing, tables.history, checkpoint, files_per_batch, refresh, layout
    )
    if not spark.catalog.tableExists(tables.snapshot):
        refresh()


def _filter_unprocessed_files(
    spark: SparkSession, files: Sequence[StoredFile], log: str
) -> Sequence[StoredFile]:
    """Exclude files that were already prepared, or were rejected and have not changed since."""
    if not files or not spark.catalog.tableExists(log):
        return files
    files_df = files_to_df(spark, files)
    log_df = spark.table(log)
    is_unchanged = struct(
        *(files_df[name] for name in _FILE_VERSION_COLUMNS)
    ) == struct(*(log_df[name] for name in _FILE_VERSION_COLUMNS))
    is_processed = (files_df.file_name == log_df.src_file_nm) & (
        log_df.reason.isNull() | is_unchanged
    )
    return [
        StoredFile(*row)
        for row in files_df.join(log_df, is_processed, "anti").collect()
    ]


def _process_in_batches(
    spark: SparkSession,
    files: Sequence[StoredFile],
    handle: ReportHandler,
    files_per_batch: int,
) -> None:
    for batch in batched(files, files_per_batch):
        with scratch(spark):
            handle(batch)


def _process_available_reports(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    handle: ReportHandler,
    files_per_batch: int,
) -> None:
    """Stream report file metadata to ``handle``, which reads the content in blocks across the executors.

    Spark's file source skips empty files and names that start with '_' or '.', so callers list the
    folder again afterwards.
    """

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Safe to collect: a micro-batch has at most files_per_batch rows.
        if files := [
            StoredFile(path, posixpath.basename(path), *version)
            for path, *version in batch_df.collect()
        ]:
            handle(files)

    options = {
        "pathGlobFilter": "*.csv",
        "maxFilesPerTrigger": files_per_batch,
        "ignoreMissingFiles": True,
    }
    files_df = arrivals(spark, landing, FILE_SCHEMA, "binaryFile", **options)
    drain(
        files_df.select("path", "length", unix_millis("modificationTime")),
        checkpoint,
        handle_batch,
    )
