"""Headcount aggregates for dashboards: the latest week by department, and week-over-week movement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    when,
)

from rosterlens.plans.fiscal import YEAR_AND_WEEK, with_fiscal_columns
from rosterlens.plans.headcount.history import REPORT_DATE
from rosterlens.plans.headcount.snapshot import is_active, get_report_dates
from rosterlens.sources.tables import create_local_df

DASHBOARD_GROUP_COLUMNS = ("year", "week", "cost_center_id", "category", "shift_type")
DASHBOARD_COUNTS = {
    "three_months_heads": "three_months = 'yes'",
    "first_year_heads": "first_year = 'yes'",
    "gfw_heads": "gfw = 'yes'",
    "on_leave_heads": "on_leave = 'Yes'",
}


def build_dashboard(snapshot: DataFrame) -> DataFrame:
    """Count distinct employees per cost centre, category and shift, in total and for each flag.

    An employee with rows in several groups is counted in each.
    """
    return (
        snapshot.filter("employee_id IS NOT NULL")
        .groupBy(*DASHBOARD_GROUP_COLUMNS, "employee_id")
        .agg(
            *(
                expr(f"any({condition}) AS {name}")
                for name, condition in DASHBOARD_COUNTS.items()
            )
        )
        .groupBy(*DASHBOARD_GROUP_COLUMNS)
        .agg(
            count("*").alias("heads"),
            *(count_if(name).alias(name) for name in DASHBOARD_COUNTS),
        )
    )


def compute_movement(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute active headcount, arrivals and departures per report date and cost centre.

    Movement is relative to the previous report. A transfer counts as a departure and an arrival, as does
    a gap caused by a missing weekly file. A cost centre whose headcount has just dropped to zero still
    has a row. Arrivals and departures are null on the earliest date, which has no previous report.
    """
    report_dates = get_report_dates(history)
    # One row per report date.
    adjacent_dates = create_local_df(
        history.sparkSession,
        zip(report_dates, [None, *report_dates], [*report_dates[1:], None]),
        f"{REPORT_DATE} date, previous_date date, next_date date",
    )
    # The size of each collected set is bounded by the number of report dates.
    employee_weeks = (
        history.filter(is_active())
        .dropna(subset=["cost_center_id", "employee_id"])
        .groupBy("cost_center_id", "employee_id")
        .agg(sort_array(collect_set(REPORT_DATE)).alias("dates"))
        .select(
            "cost_center_id", "dates", posexplode("dates").alias("index", REPORT_DATE)
        )
        .withColumn("seen_before", expr("get(dates, index - 1)"))
    )
    weekly_counts = (
        employee_weeks.join(broadcast(adjacent_dates), REPORT_DATE)
        .groupBy("cost_center_id", REPORT_DATE, "next_date")
        .agg(
            count("*").alias("heads"),
            expr("count_if(seen_before = previous_date) AS stayed"),
        )
    )
    # Emit two rows per week: its own counts, and its headcount carried forward to the next report date.
    current_row = f"{REPORT_DATE}, heads, stayed, 0L"
    carryover_row = "next_date, 0L, 0L, heads"
    stacked_counts = weekly_counts.selectExpr(
        "cost_center_id",
        f"stack(2, {current_row}, {carryover_row}) AS ({REPORT_DATE}, heads, stayed, before)",
    )
    has_previous = col(REPORT_DATE) > lit(min(report_dates, default=None))
    totals = (
        stacked_counts.dropna(subset=[REPORT_DATE])
        .groupBy(REPORT_DATE, "cost_center_id")
        .agg(
            F.sum("heads").alias("heads"),
            when(has_previous, expr("sum(heads - stayed)")).alias("arrivals"),
            when(has_previous, expr("sum(before - stayed)")).alias("departures"),
        )
    )
    return with_fiscal_columns(totals, calendar, REPORT_DATE, YEAR_AND_WEEK).select(
        REPORT_DATE, "cost_center_id", "year", "week", "heads", "arrivals", "departures"
    )
