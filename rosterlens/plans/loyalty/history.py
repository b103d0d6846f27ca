"""Reports over the full award history: control totals, employee totals and a match audit."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from rosterlens.operators.joins import find_hot_keys, salted_join
from rosterlens.plans.fiscal import YEAR_AND_PERIOD, with_fiscal_columns
from rosterlens.plans.loyalty.export import LOOKBACK_DAYS
from rosterlens.plans.loyalty.matching import (
    PURCHASE_COLUMNS,
    count_award_scans,
    award_aggregates,
    join_baskets_to_scans,
    join_baskets_to_scans_within_days,
    match_cards_to_identities,
    card_number,
    for_each_holder,
)
from rosterlens.workspace import materialize

# Match outcomes for an award scan, ranked from least to most complete.
OUTCOMES = ("no_basket", "no_identity", "no_wallet", "no_employee", "matched")
NO_BASKET, NO_IDENTITY, NO_WALLET, NO_EMPLOYEE, MATCHED = range(len(OUTCOMES))


def compute_daily_control_totals(
    baskets: DataFrame, scans: DataFrame, identities: DataFrame, today: dt.date
) -> DataFrame:
    """Backfill the export's award, point and wallet totals per code for each run date through ``today``.

    An export includes an award if both its basket and scan dates are in the lookback window, so an award
    appears in up to eight consecutive exports. Awards are pre-aggregated per identity and run date range
    before being exploded to one row per day.
    """
    is_through_today = col("trans_dt") <= today
    first_run = greatest("trans_dt", "scan_dt")
    last_run = least(date_add(least("trans_dt", "scan_dt"), LOOKBACK_DAYS), lit(today))
    return (
        join_baskets_to_scans_within_days(
            baskets.filter(is_through_today).select(*PURCHASE_COLUMNS),
            scans.filter(is_through_today),
            LOOKBACK_DAYS,
        )
        .withColumns(
            {"first_run": first_run, "later_runs": datediff(last_run, first_run)}
        )
        .groupBy("identity_id", "scan_cd", "first_run", "later_runs")
        .agg(*award_aggregates())
        .join(identities, "identity_id")
        .withColumn("days_later", expr("explode(sequence(0, later_runs))"))
        .withColumn("run_date", date_add("first_run", "days_later"))
        .groupBy("run_date", "scan_cd")
        .agg(*award_aggregates(), count_distinct("cons_wallt_id").alias("wallets"))
    )


def compute_employee_totals(
    baskets: DataFrame,
    scans: DataFrame,
    identities: DataFrame,
    employee_cards: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Aggregate awards, transactions and points per employee, fiscal period and code.

    An award counts in full for each employee who holds its wallet. Awards are pre-aggregated per wallet
    before the join to holders. Counts of single-identity transactions are additive; only transactions that
    are hot keys or span several identities keep their id for a final distinct count per employee.
    """
    group_columns = [*YEAR_AND_PERIOD, "scan_cd"]
    hot_keys = find_hot_keys(baskets, "pos_trans_id")
    awards = join_baskets_to_scans(
        baskets.select(*PURCHASE_COLUMNS), count_award_scans(scans), hot=hot_keys
    )
    # The join output is already partitioned by transaction; the aggregation and window reuse that partitioning.
    is_hot = col("pos_trans_id").isin(list(hot_keys))
    txn_window = Window.partitionBy("pos_trans_id", when(is_hot, col("identity_id")))
    is_shared = is_hot | (
        F.min("identity_id").over(txn_window) < F.max("identity_id").over(txn_window)
    )
    identity_totals = (
        with_fiscal_columns(awards, calendar, "trans_dt", YEAR_AND_PERIOD)
        .groupBy("pos_trans_id", "identity_id", *group_columns)
        .agg(*award_aggregates())
        .withColumn("shared_id", when(is_shared, col("pos_trans_id")))
        .groupBy("identity_id", *group_columns, "shared_id")
        .agg(*award_aggregates(), expr("count_if(shared_id IS NULL) AS unshared"))
    )
    wallets = identities.select("identity_id", "cons_wallt_id")
    wallet_totals = (
        salted_join(
            identity_totals,
            wallets,
            "identity_id",
            hot=find_hot_keys(baskets, "identity_id"),
        )
        .groupBy("cons_wallt_id", *group_columns, "shared_id")
        .agg(*award_aggregates(), F.sum("unshared").alias("unshared"))
    )
    holders = (
        match_cards_to_identities(
            employee_cards.filter("emple_id IS NOT NULL"), identities, ["cons_wallt_id"]
        )
        .selectExpr("cons_wallt_id", "emple_id AS employee_id")
        .distinct()
    )
    return (
        for_each_holder(wallet_totals, holders)
        .groupBy("employee_id", *group_columns)
        .agg(
            *award_aggregates(),
            expr("sum(unshared) + count(DISTINCT shared_id) AS transactions")
        )
        .select("employee_id", *group_columns, "awards", "transactions", "points")
    )


def build_match_audit(
    baskets: DataFrame,
    scans: DataFrame,
    identities: DataFrame,
    employee_cards: DataFrame,
) -> DataFrame:
    """Count award scans per day, code and match outcome, using the best outcome among each scan's baskets."""
    scan_counts = materialize(count_award_scans(scans, dated=True))
    award_baskets = salted_join(
        baskets.select("pos_trans_id", "identity_id"),
        scan_counts,
        "pos_trans_id",
        "semi",
    ).distinct()
    identity_outcomes = _classify_identities(identities, employee_cards)
    best_outcomes = (
        salted_join(
            award_baskets,
            identity_outcomes,
            "identity_id",
            "left",
            hot=find_hot_keys(baskets, "identity_id"),
        )
        .groupBy("pos_trans_id")
        .agg(F.max(coalesce("reached", lit(NO_IDENTITY))).alias("reached"))
    )
    outcome = get(lit(list(OUTCOMES)), coalesce("reached", lit(NO_BASKET)))
    return (
        scan_counts.join(best_outcomes, "pos_trans_id", "left")
        .groupBy(col("scan_dt").alias("trans_dt"), "scan_cd", outcome.alias("outcome"))
        .agg(F.sum("awards").alias("scan_rows"))
    )


def _classify_identities(identities: DataFrame, employee_cards: DataFrame) -> DataFrame:
    """Assign each identity a match outcome: no wallet, a wallet without an employee, or matched."""
    declared_cards = (
        employee_cards.filter("emple_id IS NOT NULL").select("card_num").distinct()
    )
    issued_cards = identities.select(
        "cons_wallt_id", card_number().alias("card_num")
    ).dropna()
    employee_wallets = (
        salted_join(issued_cards, declared_cards, "card_num", "semi")
        .selectExpr("cons_wallt_id", "true AS is_held")
        .distinct()
    )
    outcome_rank = (
        when(isnull("cons_wallt_id"), NO_WALLET)
        .when(col("is_held"), MATCHED)
        .otherwise(NO_EMPLOYEE)
    )
    wallets = salted_join(
        identities.select("identity_id", "cons_wallt_id"),
        employee_wallets,
        "cons_wallt_id",
        "left",
    )
    return wallets.select("identity_id", outcome_rank.alias("reached"))
