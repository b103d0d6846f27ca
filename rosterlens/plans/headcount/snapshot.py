"""Build weekly snapshots of active distribution-centre staff."""

import datetime as dt
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lit,
    lower,
    sequence,
    when,
)

from rosterlens.functions.text import parent_segment, recode, strip_token, yes_or_no
from rosterlens.operators.joins import find_hot_keys, salted_join
from rosterlens.plans.fiscal import YEAR_AND_WEEK, with_fiscal_columns
from rosterlens.plans.headcount.history import REPORT_DATE
from rosterlens.sources.partitions import finish_pending_rewrite, rewrite_partitions
from rosterlens.sources.tables import append_table, create_local_df

NOT_APPLICABLE = "Not applicable"
# Category by department code, defaulting to "Perishable".
CATEGORIES = dict.fromkeys(range(10), "Perishable") | {
    1: "Grocery",
    3: "Repack",
    4: "Frozen",
}
# Lookback window: a report covers its date and this many preceding days.
DAYS_BEFORE_REPORT = 6
# Maximum days of service (inclusive) for each new-hire flag.
THREE_MONTHS_DAYS, FIRST_YEAR_DAYS = 90, 365
# The tag stripped from shift names, and the only survey answer excluded from the gender flag.
COUNTRY_TAG = "(Canada)"
MALE_ANSWER = "b) man/boy"

SNAPSHOT_COLUMNS = (
    "year",
    "week",
    "cost_center_id",
    "time_type",
    "shift_type",
    "category",
    "gfw",
    "three_months",
    "first_year",
    "employee_id",
    "on_leave",
    "hire_date",
    "pay_rate_type",
    "job_category",
)


def is_active() -> Column:
    """Return a case-insensitive predicate matching the history rows of active employees."""
    return lower("active_status") == "yes"


def department_code() -> Column:
    """Extract the leading digit, if any, from the second-to-last segment of a time entry's organisation path."""
    return recode(
        F.ascii(parent_segment("bus_strc_path_desc")),
        {ord(digit): int(digit) for digit in string.digits},
    )


def get_report_dates(history: DataFrame) -> list[dt.date]:
    """Return the distinct report dates, oldest first. Safe to collect: there is at most one per calendar day."""
    return sorted(
        date for (date,) in history.select(REPORT_DATE).dropna().distinct().collect()
    )


def build_latest_snapshot(
    history: DataFrame, timekeeping: DataFrame, calendar: DataFrame, today: dt.date
) -> DataFrame:
    """Build the snapshot for the latest report date in the history, with tenure as of ``today``."""
    latest_date = history.agg(F.max(REPORT_DATE)).first()[0]
    return snapshots(
        history, timekeeping, calendar, [latest_date] if latest_date else [], today
    ).drop(REPORT_DATE)


def snapshots(
    history: DataFrame,
    timekeeping: DataFrame,
    calendar: DataFrame,
    dates: Sequence[dt.date],
    today: dt.date | None = None,
) -> DataFrame:
    """Build deduplicated snapshot rows for each report date in ``dates``.

    Includes active distribution-centre employees outside store support. ``category`` comes from the
    employee's last day worked that week; a day split across two categories produces two rows. Tenure
    is calculated as of ``today``, or as of each report date if ``today`` is omitted.
    """
    active_staff = history.filter(
        col(REPORT_DATE).isin(list(dates))
        & (lower("cch_level_03") == "distribution center")
        & is_active()
        & isnull("store_support_colleague")
    )
    service_days = datediff(lit(today) if today else REPORT_DATE, "hire_date")
    enriched_staff = active_staff.select(
        REPORT_DATE,
        *(name for name in SNAPSHOT_COLUMNS if name in history.columns),
        coalesce(strip_token("work_shift", COUNTRY_TAG), lit(NOT_APPLICABLE)).alias(
            "shift_type"
        ),
        yes_or_no(lower("gender") != MALE_ANSWER).alias("gfw"),
        yes_or_no(service_days <= THREE_MONTHS_DAYS).alias("three_months"),
        yes_or_no(service_days <= FIRST_YEAR_DAYS).alias("first_year"),
    )
    # Staff rows and their categories are both distinct, so the exploded result needs no further deduplication.
    categories = _get_last_worked_categories(timekeeping, dates)
    hot_keys = find_hot_keys(active_staff, "employee_id")
    joined = salted_join(
        enriched_staff.distinct(),
        categories,
        "employee_id",
        "left",
        also_on=[REPORT_DATE],
        hot=hot_keys,
    )
    exploded = joined.withColumn(
        "category", explode(coalesce("categories", lit([NOT_APPLICABLE])))
    )
    return with_fiscal_columns(exploded, calendar, REPORT_DATE, YEAR_AND_WEEK).select(
        REPORT_DATE, *SNAPSHOT_COLUMNS
    )


def backfill_snapshots(
    history: DataFrame,
    timekeeping: DataFrame,
    calendar: DataFrame,
    table: str,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Write point-in-time snapshots for ``dates`` (default: all report dates), leaving other partitions unchanged."""
    spark = history.sparkSession
    dates = get_report_dates(history) if dates is None else dates
    snapshot_rows = snapshots(history, timekeeping, calendar, dates)
    if spark.catalog.tableExists(table):
        finish_pending_rewrite(spark, table)
        rewrite_partitions(snapshot_rows, table, REPORT_DATE, cleared=dates)
    else:
        # Rebalance to avoid small files; otherwise every task writes a file to every partition.
        append_table(
            snapshot_rows.hint("rebalance", REPORT_DATE),
            table,
            partition_by=[REPORT_DATE],
        )
    return spark.table(table).select(*snapshot_rows.columns)


def _get_last_worked_categories(
    timekeeping: DataFrame, dates: Sequence[dt.date]
) -> DataFrame:
    """Return the ``categories`` of the last day worked in the report week, per employee and report date.

    Taking the max date for each of the five categories, instead of ranking entries, allows map-side partial
    aggregation to one row per key before the shuffle. This limits skew from the shared agency ID.
    """
    labels = sorted({*CATEGORIES.values(), NOT_APPLICABLE})
    # Small enough to broadcast: seven rows per report date.
    report_days = create_local_df(
        timekeeping.sparkSession, zip(set(dates)), f"{REPORT_DATE} date"
    ).withColumn(
        "appl_dt",
        explode(sequence(date_sub(REPORT_DATE, DAYS_BEFORE_REPORT), REPORT_DATE)),
    )
    min_date, max_date = (
        lit(agg_fn(dates, default=None)).cast("date") for agg_fn in (min, max)
    )
    last_worked_dates = (
        timekeeping.filter(
            col("appl_dt").between(date_sub(min_date, DAYS_BEFORE_REPORT), max_date)
        )
        .withColumn(
            "category",
            coalesce(recode(department_code(), CATEGORIES), lit(NOT_APPLICABLE)),
        )
        .join(broadcast(report_days), "appl_dt")
        .groupBy(col("emple_id").alias("employee_id"), REPORT_DATE)
        .agg(
            *(
                F.max(when(col("category") == label, col("appl_dt"))).alias(label)
                for label in labels
            )
        )
    )
    latest_categories = [
        when(col(label) == greatest(*labels), label) for label in labels
    ]
    return last_worked_dates.select(
        "employee_id",
        REPORT_DATE,
        array_compact(array(*latest_categories)).alias("categories"),
    )
