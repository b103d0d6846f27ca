"""Joins that match award scans to baskets and employee cards to wallets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    lit,
    right,
    unix_date,
)

from rosterlens.operators.joins import find_hot_keys, many_to_many_join, salted_join
from rosterlens.workspace import materialize_concurrently

# The codes that a cashier scans for a staff award.
AWARD_CODES = ("19277", "8727")
# An identity number is a prefix followed by a card number of this length.
CARD_NUMBER_LENGTH = 13
# The basket columns required to compute awards.
PURCHASE_COLUMNS = ("pos_trans_id", "identity_id", "trans_dt", "bskt_earn_pnt_qty")


def count_award_scans(
    scans: DataFrame, award_codes: Sequence[str] = AWARD_CODES, dated: bool = False
) -> DataFrame:
    """Count award scans as ``awards`` per transaction and code, and also per ``scan_dt`` if ``dated``."""
    keys = [
        "pos_trans_id",
        "scan_cd",
        *([col("trans_dt").alias("scan_dt")] if dated else []),
    ]
    return (
        scans.filter(col("scan_cd").isin(*award_codes))
        .groupBy(*keys)
        .agg(count("*").alias("awards"))
    )


def join_baskets_to_scans(
    baskets: DataFrame,
    scan_counts: DataFrame,
    also_on: Sequence[str] = (),
    hot: Mapping | None = None,
) -> DataFrame:
    """Join baskets to their award scan counts and compute the resulting ``awards`` and ``points``.

    Each pair of a basket row and an award scan is one award worth the basket's points. Multiplying by
    the counts avoids materializing every pair, however often a transaction was sent or scanned.
    ``hot`` optionally supplies the baskets' precomputed hot transaction keys.
    """
    purchases = baskets.withColumnRenamed("bskt_earn_pnt_qty", "points").withColumn(
        "sent", lit(1)
    )
    hot = find_hot_keys(baskets, "pos_trans_id") if hot is None else hot
    # Pre-aggregating duplicates costs a shuffle, which is only worthwhile for hot keys.
    if hot:
        is_hot = col("pos_trans_id").isin([key for key in hot if key is not None])
        hot_groups = purchases.filter(is_hot).groupBy(
            *purchases.drop("points", "sent").columns
        )
        hot_totals = hot_groups.agg(
            F.sum("points").alias("points"), F.sum("sent").alias("sent")
        )
        purchases = purchases.filter(~is_hot).unionByName(hot_totals)
    return (
        salted_join(purchases, scan_counts, "pos_trans_id", also_on=also_on, hot=hot)
        .withColumns(
            {"points": expr("points * awards"), "awards": expr("sent * awards")}
        )
        .drop("sent")
    )


def join_baskets_to_scans_within_days(
    baskets: DataFrame, scans: DataFrame, max_days: int
) -> DataFrame:
    """Apply :func:`join_baskets_to_scans` where ``trans_dt`` and ``scan_dt`` are at most ``max_days`` apart.

    The join key includes a date bucket ``2 * max_days`` wide, and each scan is replicated to the two buckets
    its range overlaps. This limits join fan-out when a transaction id is reused over several years.
    """

    def date_bucket(date: Column | str) -> Column:
        return floor(unix_date(date) / (2 * max_days))

    first_bucket = date_bucket(date_sub("scan_dt", max_days))
    bucketed_scans = count_award_scans(scans, dated=True).withColumn(
        "period", explode(array(first_bucket, first_bucket + 1))
    )
    joined = join_baskets_to_scans(
        baskets.withColumn("period", date_bucket("trans_dt")),
        bucketed_scans,
        also_on=["period"],
    )
    return joined.filter(F.abs(datediff("trans_dt", "scan_dt")) <= max_days).drop(
        "period"
    )


def award_aggregates() -> list[Column]:
    """Return sum expressions for ``awards`` and ``points``. The points sum is null if all its inputs are null."""
    return [F.sum("awards").alias("awards"), F.sum("points").alias("points")]


def match_cards_to_identities(
    employee_cards: DataFrame, identities: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return distinct combinations of the identity ``columns`` and the matching ``emple_id`` and ``card_num``.

    A card matches on the suffix of the identity number. The comparison is exact, so a card number that lost
    its leading zeros or kept its prefix does not match. To handle skew, the join output for a number shared
    by many employees and many identities is distributed across tasks.
    """
    declared_cards = employee_cards.select("emple_id", "card_num").distinct()
    issued_cards = identities.select(
        *columns, card_number().alias("card_num")
    ).distinct()
    return many_to_many_join(issued_cards, declared_cards, "card_num").select(
        *columns, "emple_id", "card_num"
    )


def for_each_holder(
    amounts: DataFrame, holders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join wallet amounts to wallet holders, repeating each row once per holder.

    The courtesy card's wallet is skewed on both sides, so its join output is distributed across tasks.
    """
    return many_to_many_join(
        *materialize_concurrently(amounts, holders), "cons_wallt_id", how
    )


def card_number() -> Column:
    """Extract the card number from ``identity_num``. Shorter legacy numbers are returned unchanged."""
    return right("identity_num", lit(CARD_NUMBER_LENGTH))
