"""Pay round cohorts with employee outcomes, ratios and bands."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    min_by,
    when,
)

from rosterlens.functions.bands import Bands
from rosterlens.functions.numbers import percent
from rosterlens.functions.text import recode, yes_flag
from rosterlens.plans.staff.records import (
    left_involuntarily,
    deduplicate_pay_round,
    staff,
)

# Bands for the raise and the pay-to-market ratio, in percent, with the labels used by the business.
# The market bands split at 95, although their labels say 100.
ADJUSTMENT_BANDS = Bands((-100, 0.2, 3, 1000), ("<0.2", "0.2-3", ">3"))
MARKET_BANDS = Bands((-100, 80, 95, 130, 1000), ("<80", "80-100", "100-130", ">130"))
# Potential levels as (current round code, past round text, display name).
POTENTIAL_LEVELS = (
    (1, "Too Early to Rank", "Too Early to Rank"),
    (2, "Low", "Low Potential"),
    (3, "Medium", "Medium Potential"),
    (4, "High", "High Potential"),
)
TALENT_FLAGS = ("top_talent", "hipo_hiper", "hot_skill")
# First day of the past pay round's month; exits on or after this date count as following the round.
PAST_ROUND_START = dt.date(2022, 2, 1)


def with_outcomes(employees: DataFrame, colleagues: DataFrame) -> DataFrame:
    """Add ``hire_date``, ``termination_date`` and 0/1 ``terminated`` to rows that are unique by employee.

    Involuntary leavers are excluded because they are not informative about voluntary attrition. Employees
    missing from the demographic extract are treated as retained.
    """
    outcomes = staff(colleagues).selectExpr(
        "id_win AS employee_id",
        "hire_date",
        "termination_date",
        "terminated",
        "termination_category",
    )
    return (
        employees.join(outcomes, "employee_id", "left")
        .filter(~left_involuntarily())
        .withColumn("terminated", yes_flag("terminated"))
        .drop("termination_category")
    )


def past_cohort(past_adjustments: DataFrame, colleagues: DataFrame) -> DataFrame:
    """Return one row per employee in the past round, with outcome, 0/1 talent flags, percentages and bands."""
    cohort = with_outcomes(deduplicate_pay_round(past_adjustments), colleagues)
    return _with_levels(
        cohort.withColumns({name: yes_flag(name) for name in TALENT_FLAGS}),
        adjustment_pct=col("adjustment_diff") * 100,
        market_pct=percent("final_salary", "market_annualized"),
        potential_names={text: name for _, text, name in POTENTIAL_LEVELS},
    )


def with_current_levels(current_adjustments: DataFrame) -> DataFrame:
    """Add the percentage and band columns used by the past cohort to the current round, whose schema differs."""
    return _with_levels(
        current_adjustments,
        adjustment_pct=col("total_adjustment") * 100,
        market_pct=col("market_ratio") * 100,
        potential_names={code: name for code, _, name in POTENTIAL_LEVELS},
    )


def current_cohort(current_adjustments: DataFrame) -> DataFrame:
    """Return one row per employee in the current round, with percentages and bands. No employees are excluded."""
    return with_current_levels(deduplicate_pay_round(current_adjustments))


def _with_levels(
    df: DataFrame, adjustment_pct: Column, market_pct: Column, potential_names: dict
) -> DataFrame:
    return df.withColumns(
        {"adjustment_pct": adjustment_pct, "market_pct": market_pct}
    ).withColumns(
        {
            "adjustment_band": ADJUSTMENT_BANDS.label(col("adjustment_pct")),
            "market_band": MARKET_BANDS.label(col("market_pct")),
            "potential_level": recode("potential", potential_names),
        }
    )


def build_outcome_population(
    colleagues: DataFrame, since: dt.date = PAST_ROUND_START
) -> DataFrame:
    """Return staff labelled by ``population``: 'recent_leaver' (left on or after ``since``) or 'active'.

    Involuntary leavers are excluded. A rehire with a recent termination date appears in both populations.
    """
    populations = array(
        when(col("termination_date") >= since, "recent_leaver"),
        when(isnull("terminated"), "active"),
    )
    return (
        staff(colleagues)
        .filter(~left_involuntarily())
        .select(
            "id_win",
            explode(array_compact(populations)).alias("population"),
            "terminated",
            "termination_date",
        )
    )


def reconcile_outcome_join(roster: DataFrame, colleagues: DataFrame) -> DataFrame:
    """Summarize in one row how null ids, duplicates and involuntary exits affect a roster's outcome join.

    ``fanned_rows`` is the join's row count without deduplication, computed from the counts per id.
    """
    roster_counts = roster.groupBy("employee_id").agg(count("*").alias("listed"))
    colleague_summary = colleagues.groupBy(col("id_win").alias("employee_id")).agg(
        count("*").alias("known"),
        min_by(left_involuntarily(), "row_no").alias("is_involuntary"),
        min_by(yes_flag("terminated"), "row_no").alias("terminated"),
    )
    return roster_counts.join(colleague_summary, "employee_id", "left").selectExpr(
        "coalesce(sum(listed), 0) AS source_rows",
        "coalesce(sum(listed) FILTER (WHERE employee_id IS NOT NULL), 0) AS keyed_rows",
        "count(employee_id) AS employees",
        "coalesce(sum(listed * coalesce(known, 1)) FILTER (WHERE employee_id IS NOT NULL), 0) AS fanned_rows",
        "count(employee_id) - count(known) AS unmatched",
        "count_if(is_involuntary) AS involuntary",
        "count(employee_id) - count_if(is_involuntary) AS kept",
        "count_if(terminated = 1 AND NOT is_involuntary) AS leavers",
    )
