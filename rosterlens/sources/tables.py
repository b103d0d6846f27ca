"""Helpers for reading tables and writing to catalog tables."""

import json
import secrets
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlens.session import setting
from rosterlens.workspace import materialize


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame whose rows are embedded in the query plan, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def ensure_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with the schema of ``df`` if it does not exist.

    Spark's CREATE TABLE AS SELECT registers a table only after writing it. If interrupted in between, it
    leaves an orphaned folder that makes every rerun fail.
    """
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    columns_ddl = df.schema.toNullable().toDDL()
    df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet {partition_clause}"
    )


def add_new_columns(df: DataFrame, table: str) -> None:
    """Add any columns of ``df`` that are missing from the table's schema. They are null for existing rows."""
    table_columns = df.sparkSession.table(table).columns
    if new_fields := [
        field for field in df.schema.toNullable() if field.name not in table_columns
    ]:
        df.sparkSession.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )


def get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the table's properties from the catalog."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def set_table_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Set table properties in a single ALTER TABLE statement."""
    if pairs := [
        " = ".join(json.dumps(text, ensure_ascii=False) for text in pair)
        for pair in properties.items()
    ]:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({', '.join(pairs)})")


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace a table, including its definition, and return the resulting table.

    The data is written once, to a staging table. The existing table is dropped only after the write succeeds.
    """
    if not df.sparkSession.catalog.tableExists(table):
        return append_table(df, table)
    ensure_table(df, staging_table := _staging_table_name(table))
    return _write_and_swap(df, staging_table, table)


def append_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows by column name, creating the table if needed, and return the resulting table.

    Each task writes one file per partition it has rows for, so rebalance first if tasks span many partitions.
    """
    ensure_table(df, table, partition_by)
    # Use a random attempt ID: Hadoop commits all finished tasks with the same ID, even those left by a killed job.
    with setting(
        df.sparkSession, "mapreduce.job.application.attempt.id", secrets.randbits(31)
    ):
        _align_columns(df, table).write.insertInto(table)
    return df.sparkSession.table(table)


def overwrite_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite all rows, preserving the table's schema, format and properties. Create the table if needed.

    A failure leaves the existing rows intact. Only external and partitioned tables, whose locations must not
    change, are overwritten in place, after the new rows have been materialized.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        return append_table(df, table)
    df = _align_columns(df, table)
    metadata = spark.catalog.getTable(table)
    if metadata.tableType == "EXTERNAL" or any(
        column.isPartition for column in spark.catalog.listColumns(table)
    ):
        materialize(df.to(spark.table(table).schema)).write.insertInto(
            table, overwrite=True
        )
        return spark.table(table)
    spark.sql(
        f"CREATE TABLE {(staging_table := _staging_table_name(table))} LIKE {table}"
    )
    comment = {"comment": metadata.description} if metadata.description else {}
    set_table_properties(
        spark, staging_table, get_table_properties(spark, table) | comment
    )
    return _write_and_swap(df, staging_table, table)


def overwrite_partitions(
    df: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df``. This operation is idempotent."""
    ensure_table(df, table, partition_by)
    with setting(
        df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"
    ):
        _align_columns(df, table).write.insertInto(table, overwrite=True)


def _staging_table_name(table: str) -> str:
    return f"{table}_{uuid.uuid4().hex[:12]}"


def _write_and_swap(df: DataFrame, staging_table: str, table: str) -> DataFrame:
    """Write ``df`` to the empty ``staging_table``, then swap it in for ``table``."""
    spark = df.sparkSession
    backup_table = _staging_table_name(table)
    try:
        append_table(df, staging_table)
        spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
        try:
            spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
        except Exception:
            spark.sql(f"ALTER TABLE {backup_table} RENAME TO {table}")
            raise
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
    spark.sql(f"DROP TABLE {backup_table}")
    return spark.table(table)


def _align_columns(df: DataFrame, table: str) -> DataFrame:
    """Reorder the columns of ``df`` to match the table, because inserts resolve columns by position."""
    table_columns = df.sparkSession.table(table).columns
    if sorted(table_columns) != sorted(df.columns):
        raise ValueError(
            f"{table} has the columns {table_columns}, but the rows have {df.columns}"
        )
    return df.select(*(f"`{name}`" for name in table_columns))
