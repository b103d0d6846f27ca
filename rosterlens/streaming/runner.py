"""Shared helpers for incremental jobs: reading file streams, processing micro-batches and polling for files."""

import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rosterlens.session import setting
from rosterlens.sources import storage
from rosterlens.sources.folders import FILES_PER_BATCH
from rosterlens.sources.tables import (
    ensure_table,
    get_table_properties,
    set_table_properties,
)
from rosterlens.workspace import scratch

POLL_SECONDS = 120
# Name of both the table property and the checkpoint marker file that store the stream ID.
_STREAM_PROPERTY = "rosterlens.stream"


def arrivals(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a folder as a file stream with an explicit schema."""
    folder = storage.qualify_path(spark, folder)
    filesystem, path = storage.resolve_filesystem(folder)
    filesystem.create_dir(path)
    # By default Spark ignores files modified more than a week before the newest file.
    reader_options = {
        "maxFilesPerTrigger": FILES_PER_BATCH,
        "maxFileAge": "36500d",
        **options,
    }
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**reader_options)
        .load(folder)
    )


def bind_table_to_checkpoint(
    template_df: DataFrame,
    table: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create the sink table if needed, and raise ``ValueError`` if it was populated under another checkpoint.

    A new checkpoint rereads all files and restarts batch IDs at 0, so it would skip or duplicate rows.
    """
    spark = template_df.sparkSession
    marker_path = f"{storage.qualify_path(spark, checkpoint)}/{_STREAM_PROPERTY}"
    if not storage.exists(marker_path):
        storage.write_bytes(marker_path, uuid.uuid4().hex.encode())
    with storage.open_file(marker_path) as file:
        stream_id = file.read().decode()
    ensure_table(template_df, table, partition_by)
    bound_stream_id = get_table_properties(spark, table).get(_STREAM_PROPERTY)
    if bound_stream_id is None and not spark.table(table).inputFiles():
        set_table_properties(spark, table, {_STREAM_PROPERTY: stream_id})
    elif bound_stream_id != stream_id:
        raise ValueError(
            f"{table} was not filled under the checkpoint {checkpoint}; use its own, or a new table"
        )


def drain(
    stream_df: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run ``handle_batch`` on all available micro-batches, then return. An interrupted batch is replayed on restart."""

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession):
            handle_batch(batch_df, batch_id)

    with _limit_listing_parallelism(stream_df.sparkSession):
        _create_available_now_writer(stream_df, checkpoint).foreachBatch(
            handle_with_cleanup
        ).start().awaitTermination()


def append_available_to_table(
    stream_df: DataFrame, checkpoint: str, table: str
) -> None:
    """Append all available rows to a table, then return. Spark's file sink commits each batch exactly once."""
    bind_table_to_checkpoint(stream_df, table, checkpoint)
    with _limit_listing_parallelism(stream_df.sparkSession):
        _create_available_now_writer(stream_df, checkpoint).toTable(
            table, format="parquet"
        ).awaitTermination()
    stream_df.sparkSession.catalog.refreshTable(table)


def _create_available_now_writer(
    stream_df: DataFrame, checkpoint: str
) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing to one task per core. Spark would otherwise launch one task per file."""
    cores = spark.sparkContext.defaultParallelism
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def wait_for(
    condition: Callable[[], object],
    description: str,
    limit_seconds: float,
    poll_seconds: float = POLL_SECONDS,
) -> None:
    """Poll until ``condition`` returns a truthy value; raise ``TimeoutError`` after ``limit_seconds``."""
    deadline = time.monotonic() + limit_seconds
    while not condition():
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            raise TimeoutError(f"no {description} within {limit_seconds} seconds")
        time.sleep(min(poll_seconds, remaining))
