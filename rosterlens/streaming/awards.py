"""Incrementally maintain daily award points per wallet from separate basket and scan streams.

Late rows must never be dropped, so a stream-stream join could never evict its state, and it would
emit every pair for a duplicated transaction. Instead, both streams are written to a ledger table
partitioned by week. Each micro-batch looks up only its own transactions in the ledger and adds the
newly matched pairs to the totals in the affected week partitions.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from rosterlens.operators.joins import broadcast_if_small
from rosterlens.plans.loyalty.matching import (
    AWARD_CODES,
    PURCHASE_COLUMNS,
    award_aggregates,
    join_baskets_to_scans_within_days,
)
from rosterlens.sources.partitions import upsert_batch
from rosterlens.sources.tables import create_local_df, overwrite_partitions
from rosterlens.streaming.runner import arrivals, bind_table_to_checkpoint, drain
from rosterlens.workspace import materialize

BASKET_SCHEMA = (
    "pos_trans_id bigint, identity_id bigint, trans_dt date, drvd_trans_tm string, "
    "bskt_earn_pnt_qty bigint, rec_cre_tms timestamp_ntz"
)
SCAN_SCHEMA = (
    "pos_trans_id bigint, trans_dt date, scan_cd string, rec_cre_tms timestamp_ntz"
)
TOTALS_SCHEMA = "wallet_id bigint, trans_dt date, scan_cd string, awards bigint, points bigint, week date"
# A basket and a scan match only if their dates are at most a week apart, so in the same or adjacent weeks.
MAX_DAYS_APART = 7
_DAILY_GROUP_KEYS = ("trans_dt", "scan_cd", "week")


def run_award_points(
    spark: SparkSession,
    baskets_dir: str,
    scans_dir: str,
    identities: DataFrame,
    totals: str,
    checkpoint: str,
) -> None:
    """Update the ``totals`` table with awards and points per wallet, basket date and scan code.

    Each batch overwrites its own ledger partitions and is added to the totals exactly once, so replaying
    a batch does not double-count pairs. The ledger is stored in the table ``<totals>_ledger``.
    """
    ledger_table = f"{totals}_ledger"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_partitions(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
            ledger_table,
            ["week", "batch_id"],
        )
        spark.catalog.refreshTable(ledger_table)
        deltas_df = identities.join(
            broadcast_if_small(
                materialize(_compute_batch_deltas(spark.table(ledger_table), batch_id))
            ),
            "identity_id",
        )
        deltas_df = _aggregate_by_wallet(
            deltas_df.withColumnRenamed("cons_wallt_id", "wallet_id")
        )
        upsert_batch(deltas_df, totals, "week", batch_id, _aggregate_by_wallet)

    baskets_df = arrivals(spark, baskets_dir, BASKET_SCHEMA).filter(
        "identity_id IS NOT NULL"
    )
    scans_df = arrivals(spark, scans_dir, SCAN_SCHEMA).filter(
        col("scan_cd").isin(*AWARD_CODES)
    )
    events_df = (
        baskets_df.unionByName(scans_df, allowMissingColumns=True)
        .filter("trans_dt IS NOT NULL")
        .selectExpr(
            *PURCHASE_COLUMNS,
            "scan_cd",
            "trunc(trans_dt, 'week') AS week",
            "bigint(NULL) AS batch_id",
        )
    )
    bind_table_to_checkpoint(events_df, ledger_table, checkpoint, ["week", "batch_id"])
    bind_table_to_checkpoint(
        create_local_df(spark, [], TOTALS_SCHEMA), totals, checkpoint, ["week"]
    )
    drain(events_df, checkpoint, process_batch)


def _compute_batch_deltas(ledger_df: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate basket-scan pairs with at least one side in this batch by identity, day and scan code.

    Ledger rows with a null scan code are baskets.
    """
    is_new = col("batch_id") == batch_id
    weeks = _include_adjacent_weeks(
        week for (week,) in ledger_df.filter(is_new).select("week").distinct().collect()
    )
    transaction_ids_df = broadcast_if_small(
        ledger_df.filter(is_new).select("pos_trans_id").distinct()
    )
    entries_df = materialize(
        ledger_df.filter(col("week").isin(weeks)).join(
            transaction_ids_df, "pos_trans_id", "semi"
        )
    )
    baskets_df = entries_df.filter(isnull("scan_cd")).drop("scan_cd")
    new_basket_pairs_df = join_baskets_to_scans_within_days(
        baskets_df.filter(is_new), entries_df, MAX_DAYS_APART
    )
    new_scan_pairs_df = join_baskets_to_scans_within_days(
        baskets_df.filter(~is_new), entries_df.filter(is_new), MAX_DAYS_APART
    )
    return (
        new_basket_pairs_df.unionByName(new_scan_pairs_df)
        .groupBy("identity_id", *_DAILY_GROUP_KEYS)
        .agg(*award_aggregates())
    )


def _aggregate_by_wallet(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("wallet_id", *_DAILY_GROUP_KEYS).agg(*award_aggregates())


def _include_adjacent_weeks(weeks: Iterable[dt.date]) -> list[dt.date]:
    ordinals = {week.toordinal() + offset for week in weeks for offset in (-7, 0, 7)}
    return [
        dt.date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= dt.date.max.toordinal()
    ]
