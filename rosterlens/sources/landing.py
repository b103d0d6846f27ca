"""Restore the landing area from a data folder's ``landing_files`` table, which stores one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, substr

from rosterlens.sources.folders import write_files
from rosterlens.sources.tables import read_table


def read_landed_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return the ``file_path``, ``arrived_at`` and ``content`` of all files under a landing folder."""
    path = col("file_path")
    # Exclude directory markers, which object stores list as empty files with a trailing slash.
    return read_table(spark, data_dir, "landing_files").filter(
        path.startswith(f"{folder}/") & ~path.endswith("/")
    )


def list_landed_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """List the ``file_name`` and ``size_bytes`` of a folder's files non-recursively, without restoring them."""
    relative_path = substr("file_path", lit(len(folder) + 2))
    return (
        read_landed_files(spark, data_dir, folder)
        .filter(~relative_path.contains("/"))
        .select(
            relative_path.alias("file_name"),
            length("content").cast("bigint").alias("size_bytes"),
        )
    )


def restore_files(files_df: DataFrame, root: str) -> None:
    """Write landing files to their paths under ``root``, byte for byte."""
    # Rebalance because thousands of small files fit in one row group, which a single task would otherwise write.
    write_files(files_df.hint("rebalance"), root)


def restore_folder(spark: SparkSession, data_dir: str, folder: str, root: str) -> str:
    """Restore a landing folder under ``root`` and return its path."""
    restore_files(read_landed_files(spark, data_dir, folder), root)
    return f"{root}/{folder}"
