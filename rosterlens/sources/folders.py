"""Bulk file operations: distributing files across tasks, and writing, moving and publishing them."""

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlens.sources import storage
from rosterlens.sources.storage import StoredFile
from rosterlens.sources.tables import create_local_df
from rosterlens.workspace import materialize, get_shared_folder, get_staging_folder

# Subfolders of the landing folder that files are moved to after processing.
PROCESSED, REJECTED = "Processed", "Rejected"

# Maximum number of files per load, and of file names embedded in a query plan.
FILES_PER_BATCH = 10_000
# Target read workload per task, in bytes of text or number of small files.
BYTES_PER_TASK, FILES_PER_TASK = 64 << 20, 1_000
# Maximum number of files to move on the driver without launching a Spark job.
DIRECT_MOVES = 32
# Matches the job ID in a Spark output file name.
_JOB_ID = re.compile(r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def create_listing_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with one row per file. Large listings are materialized in batches to keep query plans small."""
    if len(rows) <= FILES_PER_BATCH:
        return create_local_df(spark, rows, schema)
    batch_dfs = (
        materialize(create_local_df(spark, batch, schema))
        for batch in batched(rows, FILES_PER_BATCH)
    )
    return reduce(DataFrame.union, batch_dfs)


def files_to_df(spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
    """Convert a file listing to a DataFrame of ``uri``, ``file_name``, ``size_bytes`` and ``modified_ms``."""
    return create_listing_df(
        spark,
        files,
        "uri string, file_name string, size_bytes bigint, modified_ms bigint",
    )


def in_batches(
    files: Sequence[StoredFile], size: int = FILES_PER_BATCH
) -> list[Sequence[StoredFile]]:
    """Split files into batches of at most ``size``. Empty input gives one empty batch, so a load still creates its table."""
    return list(batched(files, size)) or [()]


def task_count(
    spark: SparkSession,
    files: Sequence[StoredFile],
    bytes_per_task: int = BYTES_PER_TASK,
) -> int:
    """Estimate the number of read tasks from file size and count, with the default parallelism as a minimum."""
    estimated_tasks = sum(
        file.size_bytes / bytes_per_task + 1 / FILES_PER_TASK for file in files
    )
    return max(spark.sparkContext.defaultParallelism, math.ceil(estimated_tasks))


def _for_each_row(rows: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` with each row's values on the executors. The action must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                action(*(value.as_py() for value in values))
        yield from ()

    rows.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its relative ``file_path`` under ``folder``."""
    root = storage.qualify_path(files.sparkSession, folder)

    def write_file(file_path: str, content: bytes) -> None:
        if ".." in file_path.split("/"):
            raise ValueError(f"{file_path!r} leads out of the folder")
        storage.write_bytes(f"{root}/{file_path}", content)

    _for_each_row(files.select("file_path", col("content").cast("binary")), write_file)


def move_to_subfolders(files: DataFrame, folder: str) -> None:
    """Move each ``file_name`` in ``folder`` to its ``subfolder`` without overwriting existing files.

    A non-null ``reason`` is written to a sidecar text file. Files that no longer exist are skipped.
    """
    root = storage.qualify_path(files.sparkSession, folder)

    def move_file(file_name: str, subfolder: str, reason: str | None) -> None:
        if storage.exists(f"{root}/{file_name}"):
            target_uri = storage.find_unused_uri(f"{root}/{subfolder}", file_name)
            if reason is not None:
                storage.write_bytes(f"{target_uri}.reason.txt", f"{reason}\n".encode())
            storage.move_file(f"{root}/{file_name}", target_uri)

    _for_each_row(
        _repartition_moves(files.select("file_name", "subfolder", "reason")), move_file
    )


def _repartition_moves(moves_df: DataFrame) -> DataFrame:
    """Repartition to parallelize file moves. The rows are small, but each move is a copy on an object store."""
    return moves_df.repartition(moves_df.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def publishing(spark: SparkSession, folder: str, suffix: str) -> Iterator[str]:
    """Yield a staging folder and, on success, promote its files ending in ``suffix`` to ``folder``.

    File names are deterministic, so a rerun overwrites the previous output. Files with other suffixes are untouched,
    and a failed write leaves the previous output intact. Output is staged in the shared folder. Old files with no
    replacement are archived there under ``rosterlens-superseded``, so no stale files remain in ``folder``.
    """
    staging_folder = f"{get_staging_folder(spark)}/draft-{uuid.uuid4().hex}"
    remove_staging_folder = storage.create_folder(staging_folder)
    try:
        yield staging_folder
        _promote(spark, staging_folder, storage.qualify_path(spark, folder), suffix)
    finally:
        remove_staging_folder()


def publish_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Publish ``rows`` to ``folder`` as Parquet and read the result back."""
    with publishing(rows.sparkSession, folder, ".parquet") as staging_folder:
        rows.write.parquet(staging_folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _promote(spark: SparkSession, draft: str, folder: str, suffix: str) -> None:
    archive_folder = f"{get_shared_folder(spark)}/rosterlens-superseded/{posixpath.basename(folder)}-{uuid.uuid4().hex}"

    def promote_or_archive(file_name: str, staged_uri: str | None) -> None:
        target_uri = f"{folder}/{file_name}"
        if staged_uri is None:
            if storage.exists(target_uri):
                storage.move_file(target_uri, f"{archive_folder}/{file_name}")
        elif storage.exists(staged_uri):
            storage.move_file(staged_uri, target_uri)

    staged_uris = dict.fromkeys(
        file.file_name for file in storage.list_files(spark, folder, suffix)
    )
    staged_uris |= {
        _JOB_ID.sub("", file.file_name): file.uri
        for file in storage.list_files(spark, draft, suffix)
    }
    if len(staged_uris) > DIRECT_MOVES:
        moves_df = create_listing_df(
            spark, list(staged_uris.items()), "name string, successor string"
        )
        _for_each_row(_repartition_moves(moves_df), promote_or_archive)
    else:
        for file_name, staged_uri in staged_uris.items():
            promote_or_archive(file_name, staged_uri)
