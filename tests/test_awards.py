import datetime as dt

import pytest

from rosterlens.operators import joins
from rosterlens.plans.loyalty import queries, sql
from rosterlens.plans.loyalty.export import build_payroll_export, run_daily_export
from rosterlens.plans.loyalty.history import compute_employee_totals
from rosterlens.sources.tables import create_local_df
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

TODAY = dt.date(2024, 1, 27)
# These card numbers are synthetic test data.
CARDS = {number: str(number) * 13 for number in (1, 2, 3, 4)}


def days_ago(days):
    return TODAY - dt.timedelta(days)


def make_baskets(spark, *rows):
    baskets = create_local_df(
        spark,
        rows,
        "pos_trans_id bigint, identity_id bigint, trans_dt date, bskt_earn_pnt_qty bigint",
    )
    return baskets.selectExpr("*", "'10:30:00' AS drvd_trans_tm")


def make_scans(spark, *rows):
    return create_local_df(
        spark, rows, "pos_trans_id bigint, trans_dt date"
    ).selectExpr("*", "'8727' AS scan_cd")


@pytest.fixture
def identities(spark):
    """Create four identities: 1 and 2 share a wallet; 3 and 4 each have their own."""
    rows = [
        (identity_id, max(identity_id, 2) * 10, None, f"600{card}")
        for identity_id, card in CARDS.items()
    ]
    return create_local_df(
        spark,
        rows,
        "identity_id bigint, cons_wallt_id bigint, hse_hld_wallt_id bigint, identity_num string",
    )


@pytest.fixture
def cards(spark):
    """Register cards 1, 2 and 3 to one employee, with a duplicate row for card 1."""
    return create_local_df(
        spark,
        [("E", CARDS[number]) for number in (1, 1, 2, 3)],
        "emple_id string, card_num string",
    )


def test_export_covers_eight_day_window_and_counts_each_scan_and_card(
    spark, identities, cards
):
    baskets = make_baskets(
        spark,
        (1, 1, days_ago(7), 100),
        (2, 3, days_ago(8), 5),
        (3, 4, TODAY, None),
        (4, 3, TODAY, 5),
        (5, 9, TODAY, 5),
    )
    scans = make_scans(
        spark,
        (1, days_ago(7)),
        (1, days_ago(6)),
        (2, days_ago(7)),
        (3, TODAY),
        (4, days_ago(-1)),
        (5, TODAY),
    )
    export = build_payroll_export(baskets, scans, identities, cards, TODAY)
    assert_same_rows(
        export.select("employee_id", "trans_date_time", "points_award", "wallet_id"),
        [("E", "2024-01-20 10:30:00", 200, 20)] * 2
        + [(None, "2024-01-27 10:30:00", None, 40)],
    )


def test_daily_export_overwrites_table(spark, identities, cards, table_name):
    baskets = make_baskets(spark, (1, 3, days_ago(9), 1), (2, 3, TODAY, 2))
    scans = make_scans(spark, (1, days_ago(9)), (2, TODAY))
    for run_date, expected in (
        (days_ago(5), [(1, 1)]),
        (TODAY, [(1, 2)]),
        (days_ago(-20), []),
    ):
        run_daily_export(
            baskets, scans, identities, cards, table_name("export"), run_date
        )
        assert (
            collect_rows(
                spark.table(table_name("export")).select("row_id", "points_award")
            )
            == expected
        )


def test_transaction_with_multiple_identities_counts_once_per_employee(
    spark, identities, cards
):
    baskets = make_baskets(
        spark,
        (1, 1, TODAY, 10),
        (1, 2, TODAY, 10),
        (1, 3, TODAY, 10),
        (2, 1, TODAY, 1),
        (2, 1, TODAY, 1),
    )
    calendar = create_local_df(
        spark, [(TODAY, 2024, 1)], "cal_dt date, yr_num bigint, pd_of_yr_num bigint"
    )
    totals = compute_employee_totals(
        baskets, make_scans(spark, (1, None), (2, TODAY)), identities, cards, calendar
    )
    assert collect_rows(totals) == [("E", 2024, 1, "8727", 5, 2, 32)]


def test_heavily_duplicated_transaction_does_not_cause_join_explosion(
    spark, identities, cards
):
    duplicates = spark.range(300_000).selectExpr(
        "1L AS pos_trans_id", f"DATE '{TODAY}' AS trans_dt"
    )
    baskets = duplicates.selectExpr(
        "*", "3L AS identity_id", "2L AS bskt_earn_pnt_qty", "'' AS drvd_trans_tm"
    )
    scans = duplicates.selectExpr("*", "'19277' AS scan_cd")
    assert collect_rows(
        build_payroll_export(baskets, scans, identities, cards, TODAY).select(
            "points_award"
        )
    ) == [(2 * 300_000**2,)]


@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
def test_results_are_unchanged_with_many_hot_keys(spark, data_dir, db, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 50)
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    assert_matches_sql(
        queries.loyalty_awards(spark, data_dir).drop("row_id"),
        db,
        sql.UNNUMBERED_AWARD_EXPORT_SQL,
    )
    assert_matches_sql(
        queries.loyalty_daily_backfill(spark, data_dir),
        db,
        sql.LOYALTY_DAILY_BACKFILL_SQL,
    )
    assert_matches_sql(
        queries.employee_award_totals(spark, data_dir),
        db,
        sql.EMPLOYEE_AWARD_TOTALS_SQL,
    )
    assert_matches_sql(
        queries.loyalty_match_audit(spark, data_dir), db, sql.LOYALTY_MATCH_AUDIT_SQL
    )
