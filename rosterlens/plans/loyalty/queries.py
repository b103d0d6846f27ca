"""Staff award and loyalty queries that read from a data directory."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators.reshaping import union_tables
from rosterlens.operators.sketches import approx_profile, approx_frequent_values
from rosterlens.plans import EXPORT_DATE
from rosterlens.plans.loyalty import history
from rosterlens.plans.loyalty.export import run_daily_export
from rosterlens.plans.loyalty.matching import match_cards_to_identities
from rosterlens.sources.copies import copy_samples
from rosterlens.sources.tables import read_table, read_tables
from rosterlens.workspace import Workspace

AWARD_TABLES = ("baskets", "scans", "identities", "employee_cards")
LARGE_TABLES = ("identities", "baskets", "scans")
SAMPLE_DAY = dt.date(2023, 9, 15)
# Midway between 0.5% (must be included) and 0.4% (must be excluded); the sketch error is below that margin.
MIN_FREQUENT_SHARE = 0.0045


def loyalty_awards(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Export the trailing week's award points and the employees who hold the wallets, in the payroll layout."""
    target_table = Workspace(spark, "loyalty").table("award_export")
    return run_daily_export(
        *read_tables(spark, data_dir, *AWARD_TABLES), target_table, today
    )


def employee_wallet_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map employees' declared cards to all matching loyalty identities and their wallets."""
    cards, identities = read_tables(spark, data_dir, "employee_cards", "identities")
    return match_cards_to_identities(
        cards, identities, ["cons_wallt_id", "hse_hld_wallt_id", "identity_num"]
    )


def loyalty_daily_backfill(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Backfill the award export's control totals for every day in the history."""
    return history.compute_daily_control_totals(
        *read_tables(spark, data_dir, "baskets", "scans", "identities"), today
    )


def employee_award_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum award points per employee, fiscal period and code for taxable benefit reporting."""
    return history.compute_employee_totals(
        *read_tables(spark, data_dir, *AWARD_TABLES, "fiscal_calendar")
    )


def loyalty_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's award scans that match an employee, and the rest by the join at which they fail."""
    return history.build_match_audit(*read_tables(spark, data_dir, *AWARD_TABLES))


def sample_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = LARGE_TABLES,
    sample_date: dt.date = SAMPLE_DAY,
    row_count: int = 10,
) -> DataFrame:
    """Check access to the loyalty tables by copying a few rows of each, and return the union of the samples."""
    sources = {name: read_table(spark, data_dir, name) for name in table_names}
    samples = copy_samples(
        sources, Workspace(spark, "access").table("sample_"), sample_date, row_count
    )
    combined = union_tables(samples, "table_name")
    # Keep the load timestamp as the last column, as in the source tables.
    return combined.select(
        sorted(combined.columns, key=lambda name: name == "rec_cre_tms")
    )


def approx_profile_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column of the large loyalty tables."""
    return union_tables(
        {
            name: approx_profile(read_table(spark, data_dir, name))
            for name in LARGE_TABLES
        },
        "table_name",
    )


def frequent_scan_codes(
    spark: SparkSession, data_dir: str, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return approximate counts for codes that make up at least ``min_share`` of scans (about 0.5% by default)."""
    scans = read_table(spark, data_dir, "scans").filter("scan_cd IS NOT NULL")
    return approx_frequent_values(scans, "scan_cd", min_share).withColumnRenamed(
        "total_rows", "total_scans"
    )
