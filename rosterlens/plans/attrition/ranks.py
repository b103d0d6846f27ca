"""Reports by risk rank. ``past`` and ``current`` are ranked cohorts, with one row per employee."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from rosterlens.functions.numbers import percent
from rosterlens.functions.text import yes_flag
from rosterlens.operators.joins import salted_join
from rosterlens.operators.reshaping import union_tables, to_long
from rosterlens.plans.attrition.risk import FEATURES, RANKINGS
from rosterlens.plans.pay.cohort import build_outcome_population, with_outcomes

SCORE_COLUMNS = ("p_terminate", "p_stay", *RANKINGS)


def select_past_scores(past: DataFrame) -> DataFrame:
    """Select the outcome, scores and both ranks for each employee in the past cohort."""
    return past.select("employee_id", "terminated", *SCORE_COLUMNS)


def select_current_scores(current: DataFrame) -> DataFrame:
    """Select the features, scores and both ranks for each employee in the current cohort."""
    return current.select("employee_id", *FEATURES, *SCORE_COLUMNS)


def build_past_roster(past: DataFrame) -> DataFrame:
    """Return the risk rank and adjustment flag for each employee in the past cohort."""
    return past.select("employee_id", "received_adjustment", "risk_rank")


def build_current_roster(
    current_adjustments: DataFrame, current: DataFrame
) -> DataFrame:
    """Append the risk rank to the current round's source rows, dropping rows with a null ``employee_id``."""
    ranked = salted_join(
        current_adjustments, current.select("employee_id", "risk_rank"), "employee_id"
    )
    return ranked.select(*current_adjustments.columns, "risk_rank")


def summarize_risk_groups(past: DataFrame, current: DataFrame) -> DataFrame:
    """Return the size and score range of each risk group, by cohort and ranking."""
    cohorts = {
        name: df.select("p_terminate", *RANKINGS)
        for name, df in (("past", past), ("current", current))
    }
    combined = union_tables(cohorts, "cohort")
    return (
        to_long(
            combined,
            list(RANKINGS),
            ("ranking", "rank_value"),
            "int",
            keep=["cohort", "p_terminate"],
        )
        .groupBy("cohort", "ranking", "rank_value")
        .agg(
            count("*").alias("employees"),
            F.min("p_terminate").alias("min_p_terminate"),
            F.max("p_terminate").alias("max_p_terminate"),
        )
    )


def summarize_rank_migration(past: DataFrame, current: DataFrame) -> DataFrame:
    """Aggregate headcount, leavers and mean risks by past and current rank, for employees in both rounds."""
    past_ranks = past.selectExpr(
        "employee_id",
        "terminated",
        "risk_rank AS past_rank",
        "p_terminate AS past_risk",
    )
    current_ranks = current.selectExpr(
        "employee_id", "risk_rank AS current_rank", "p_terminate AS current_risk"
    )
    return (
        past_ranks.join(current_ranks, "employee_id")
        .groupBy("past_rank", "current_rank")
        .agg(
            count("*").alias("employees"),
            F.sum("terminated").alias("leavers"),
            avg("past_risk").alias("past_mean_risk"),
            avg("current_risk").alias("current_mean_risk"),
        )
    )


def count_outcomes_by_rank(
    past: DataFrame, current: DataFrame, colleagues: DataFrame, since: dt.date
) -> DataFrame:
    """Count leavers and non-leavers by cohort and rank.

    In the current cohort, only voluntary terminations on or after ``since`` count as leavers. Each of its
    employees is counted once per matching row in the outcome population, or once if there is no match.
    """
    outcomes = build_outcome_population(colleagues, since).selectExpr(
        "id_win AS employee_id", "terminated"
    )
    current_outcomes = current.select("employee_id", "risk_rank").join(
        outcomes, "employee_id", "left"
    )
    cohorts = {
        "past": past.select("risk_rank", "terminated"),
        "current": current_outcomes.select(
            "risk_rank", yes_flag("terminated").alias("terminated")
        ),
    }
    combined = union_tables(cohorts, "cohort")
    return combined.groupBy("cohort", "risk_rank", "terminated").agg(
        count("*").alias("employees")
    )


def summarize_raises_by_rank(past: DataFrame) -> DataFrame:
    """Summarize the past round's percentage raises by rank, outcome and whether an adjustment was received."""
    raise_pct = percent(expr("final_salary - annualized_rate"), "annualized_rate")
    return (
        past.filter("received_adjustment IS NOT NULL")
        .groupBy("risk_rank", "terminated", "received_adjustment")
        .agg(
            count("*").alias("employees"),
            avg(raise_pct).alias("mean_raise_pct"),
            F.min(raise_pct).alias("min_raise_pct"),
            F.max(raise_pct).alias("max_raise_pct"),
        )
    )


def backtest(roster: DataFrame, scored: DataFrame, colleagues: DataFrame) -> DataFrame:
    """Join roster rows to scores and actual outcomes, excluding unscored employees and involuntary leavers."""
    scored_outcomes = with_outcomes(
        scored.select("employee_id", "p_terminate"), colleagues
    )
    matched = salted_join(
        roster.select("row_no", "employee_id"), scored_outcomes, "employee_id"
    )
    return matched.select("row_no", "employee_id", "p_terminate", "terminated")
