"""Incrementally maintain each employee's latest department from a stream of time entries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rank

from rosterlens.plans.headcount.snapshot import department_code
from rosterlens.sources.folders import FILES_PER_BATCH
from rosterlens.sources.partitions import upsert_batch
from rosterlens.streaming.runner import arrivals, bind_table_to_checkpoint, drain

TIME_ENTRY_SCHEMA = "emple_id string, appl_dt date, bus_strc_path_desc string, rec_cre_tms timestamp_ntz"
# Number of table partitions. Rows are assigned by a hash of the employee ID.
NUM_BUCKETS = 32
_ENTRY_KEYS = ("emple_id", "department_code", "appl_dt")


def run_latest_department(
    spark: SparkSession,
    entries_dir: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Upsert new time entries into ``table``, keeping each employee's departments on their latest day.

    A late entry for an earlier day is ignored, and one for the latest day increments its ``entries`` count.
    The table is the only state, so state size scales with the number of employees and no watermark is needed.
    Each batch reads and rewrites only the ``bucket`` partitions of the employees it contains.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(
            _sum_entry_counts(batch_df), table, "bucket", batch_id, _filter_latest_day
        )

    entries = (
        arrivals(
            spark, entries_dir, TIME_ENTRY_SCHEMA, maxFilesPerTrigger=files_per_batch
        )
        .dropna(subset=["emple_id", "appl_dt"])
        .withColumn("department_code", department_code())
        .selectExpr(
            *_ENTRY_KEYS,
            "1L AS entries",
            f"pmod(hash(emple_id), {NUM_BUCKETS}) AS bucket",
        )
    )
    bind_table_to_checkpoint(entries, table, checkpoint, ["bucket"])
    drain(entries, checkpoint, process_batch)
    spark.catalog.refreshTable(table)


def _sum_entry_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_ENTRY_KEYS, "bucket").agg(
        F.sum("entries").alias("entries")
    )


def _filter_latest_day(entries: DataFrame) -> DataFrame:
    """Keep each employee's latest day. The input is pre-aggregated, so even the agency ID does not cause skew."""
    recency_rank = rank().over(Window.partitionBy("emple_id").orderBy(desc("appl_dt")))
    return _sum_entry_counts(
        entries.withColumn("recency", recency_rank).filter("recency = 1")
    )
