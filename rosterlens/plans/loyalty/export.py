"""The daily export of the trailing week's award points to payroll, where they are a taxable benefit."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rosterlens.functions.dates import in_trailing_days
from rosterlens.operators.positions import number_rows
from rosterlens.plans.loyalty.matching import (
    AWARD_CODES,
    PURCHASE_COLUMNS,
    count_award_scans,
    join_baskets_to_scans,
    match_cards_to_identities,
    for_each_holder,
)
from rosterlens.sources.tables import overwrite_table

# The export covers today and this many days before it.
LOOKBACK_DAYS = 7

# Payroll reads columns by position and expects the empty placeholders.
PAYROLL_LAYOUT = (
    "row_id",
    "emple_id AS employee_id",
    "string(NULL) AS empty_col_1",
    "trans_date_time",
    "scan_cd AS plu_number",
    "scan_cd AS one_time_payment_plan",
    "string(NULL) AS empty_col_2",
    "string(NULL) AS empty_col_3",
    "string(NULL) AS empty_col_4",
    "string(NULL) AS empty_col_5",
    "points AS points_award",
    "cons_wallt_id AS wallet_id",
    "hse_hld_wallt_id",
    "identity_num",
)


def build_payroll_export(
    baskets: DataFrame,
    scans: DataFrame,
    identities: DataFrame,
    employee_cards: DataFrame,
    today: dt.date,
    award_codes: Sequence[str] = AWARD_CODES,
) -> DataFrame:
    """Sum award points per card identity, code and purchase time, with one row per wallet holder.

    A holder is an employee and declared card pair, so two cards on one wallet produce two rows. Points
    on a wallet with no matching employee appear once, with a null employee id.
    """
    is_recent = in_trailing_days("trans_dt", today, LOOKBACK_DAYS)
    purchases = baskets.filter(is_recent).select(*PURCHASE_COLUMNS, "drvd_trans_tm")
    purchase_time = expr(
        "concat(string(trans_dt), ' ', drvd_trans_tm) AS trans_date_time"
    )
    # Pre-aggregate before the identity join so even the courtesy card has at most one row per code and second.
    points = (
        join_baskets_to_scans(
            purchases, count_award_scans(scans.filter(is_recent), award_codes)
        )
        .groupBy("identity_id", "scan_cd", purchase_time)
        .agg(F.sum("points").alias("points"))
        .join(identities, "identity_id")
        .groupBy(
            "cons_wallt_id",
            "hse_hld_wallt_id",
            "identity_num",
            "scan_cd",
            "trans_date_time",
        )
        .agg(F.sum("points").alias("points"))
    )
    holders = match_cards_to_identities(
        employee_cards, identities, ["cons_wallt_id"]
    ).drop("card_num")
    return number_rows(for_each_holder(points, holders, "left"), "row_id").selectExpr(
        *PAYROLL_LAYOUT
    )


def run_daily_export(
    baskets: DataFrame,
    scans: DataFrame,
    identities: DataFrame,
    employee_cards: DataFrame,
    target_table: str,
    today: dt.date,
) -> DataFrame:
    """Overwrite ``target_table`` with today's export, creating the table on the first run."""
    return overwrite_table(
        build_payroll_export(baskets, scans, identities, employee_cards, today),
        target_table,
    )
