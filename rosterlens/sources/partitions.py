"""Crash-safe, in-place partition rewrites for data derived from the target table itself.

New rows are first written to the journal table ``<table>_rewrite``, which is then marked as committed and used to
overwrite the partitions. If the overwrite is interrupted, the next writer replays it. Current data always stays at the
table's own location, so reads by name and by path return the same rows.
"""

import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from rosterlens.sources.tables import (
    append_table,
    overwrite_partitions,
    get_table_properties,
    set_table_properties,
)
from rosterlens.workspace import materialize

# Table property keys for a committed rewrite's plan and the ID of the last applied micro-batch.
_PLAN = "rosterlens.rewrite"
_LAST_BATCH = "rosterlens.last_batch"


def isin_null_safe(column: str, values: Collection) -> Column:
    """Build an ``isin`` predicate that also matches nulls if ``values`` contains None. Supports partition pruning."""
    return col(column).isin([value for value in values if value is not None]) | (
        isnull(column) & (None in values)
    )


def rewrite_partitions(
    rows: DataFrame,
    table: str,
    column: str,
    cleared: Collection = (),
    marks: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the partitions present in ``rows`` and set ``marks`` as table properties.

    Partitions listed in ``cleared`` are truncated unless they receive new rows. Call :func:`finish_pending_rewrite`
    before deriving ``rows`` from the table.
    """
    spark = rows.sparkSession
    journal_table = _journal_table_name(table)
    append_table(rows.hint("rebalance", column), journal_table)
    staged_partitions = (
        _get_partition_values(spark.table(journal_table), column) if cleared else []
    )
    plan = {
        "column": column,
        "cleared": [value for value in cleared if value not in staged_partitions],
        "marks": marks or {},
    }
    set_table_properties(spark, journal_table, {_PLAN: json.dumps(plan, default=str)})
    finish_pending_rewrite(spark, table)


def finish_pending_rewrite(spark: SparkSession, table: str) -> None:
    """Apply the pending rewrite, if any. An uncommitted journal is discarded."""
    journal_table = _journal_table_name(table)
    if not spark.catalog.tableExists(journal_table):
        return
    if plan := json.loads(
        get_table_properties(spark, journal_table).get(_PLAN, "null")
    ):
        column = plan["column"]
        for value in plan["cleared"]:
            empty_query = f"SELECT * EXCEPT (`{column}`) FROM {journal_table} LIMIT 0"
            spark.sql(
                f"INSERT OVERWRITE {table} PARTITION (`{column}` = {json.dumps(value)}) BY NAME {empty_query}"
            )
        overwrite_partitions(spark.table(journal_table), table, [column])
        set_table_properties(spark, table, plan["marks"])
    spark.sql(f"DROP TABLE {journal_table}")


def upsert_batch(
    changes_df: DataFrame,
    table: str,
    column: str,
    batch_id: int,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a micro-batch exactly once by applying ``merge`` to the union of ``changes_df`` and the affected partitions."""
    spark = changes_df.sparkSession
    finish_pending_rewrite(spark, table)
    if int(get_table_properties(spark, table).get(_LAST_BATCH, -1)) >= batch_id:
        return
    changes_df = materialize(changes_df)
    merged_df = merge(
        spark.table(table)
        .filter(isin_null_safe(column, _get_partition_values(changes_df, column)))
        .unionByName(changes_df)
    )
    rewrite_partitions(merged_df, table, column, marks={_LAST_BATCH: str(batch_id)})


def _journal_table_name(table: str) -> str:
    return f"{table}_rewrite"


def _get_partition_values(rows: DataFrame, column: str) -> list:
    """Return the distinct values of the partition column."""
    return [value for (value,) in rows.select(column).distinct().collect()]
