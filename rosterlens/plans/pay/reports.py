"""Descriptive reports on the pay rounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from rosterlens.functions.numbers import percent
from rosterlens.operators.joins import join_with_suffixes
from rosterlens.operators.reshaping import (
    count_all_combinations,
    pivot_mean,
    union_tables,
    to_long,
)
from rosterlens.workspace import materialize

# Maps each performance rating to its column name in the potential-by-performance matrix.
PERFORMANCE_HEADINGS = {
    "Developing Contributor": "developing_contributor",
    "Exceptional Contributor": "exceptional_contributor",
    "Not Performing": "not_performing",
    "Successful Contributor": "successful_contributor",
}
TALENT_DIMENSIONS = ("performance", "potential")


def summarize_by_grade(cohort_df: DataFrame) -> DataFrame:
    """Return the leaver count and mean pay, raise and market ratio per grade."""
    return (
        cohort_df.filter("grade IS NOT NULL")
        .groupBy("grade")
        .agg(
            F.sum("terminated").alias("leavers"),
            avg("annualized_rate").alias("mean_pay"),
            avg("adjustment_pct").alias("mean_adjustment_pct"),
            avg("market_pct").alias("mean_market_pct"),
        )
    )


def summarize_by_adjustment(cohort_df: DataFrame) -> DataFrame:
    """Count leavers and stayers by adjustment status (``scope`` 'total') and, if adjusted, by grade ('grade')."""
    by_grade_df = materialize(
        cohort_df.groupBy("received_adjustment", "terminated", "grade").agg(
            count("*").alias("employees"),
            avg("adjustment_pct").alias("mean_adjustment_pct"),
        )
    )
    flag_values = {"received_adjustment": (0, 1), "terminated": (0, 1)}
    summaries_by_scope = {
        "grade": by_grade_df.filter("received_adjustment = 1 AND grade IS NOT NULL"),
        "total": count_all_combinations(
            by_grade_df, [], flag_values, "employees", count=F.sum("employees")
        ),
    }
    return union_tables(summaries_by_scope, "scope")


def summarize_by_talent_segment(cohort_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate headcount, ``extra_aggs``, talent-flag shares and mean raise by performance rating and by potential."""
    return (
        to_long(
            cohort_df, TALENT_DIMENSIONS, ("dimension", "level"), "string", keep=["*"]
        )
        .filter("level IS NOT NULL")
        .groupBy("dimension", "level")
        .agg(
            count("*").alias("employees"),
            *extra_aggs,
            *(
                avg(flag).alias(f"{flag}_share")
                for flag in ("hipo_hiper", "hot_skill", "top_talent")
            ),
            avg("adjustment_pct").alias("mean_adjustment_pct"),
        )
    )


def attrition_by_talent_segment(cohort_df: DataFrame) -> DataFrame:
    """Summarize each talent segment, including its leaver count and attrition rate."""
    leaver_count = F.sum("terminated")
    return summarize_by_talent_segment(
        cohort_df,
        leaver_count.alias("leavers"),
        percent(leaver_count, count("*")).alias("attrition_pct"),
    )


def build_talent_matrix(cohort_df: DataFrame, value_column: str) -> DataFrame:
    """Pivot the mean of ``value_column`` into one row per potential and one column per performance rating."""
    return pivot_mean(
        cohort_df, "potential", "performance", PERFORMANCE_HEADINGS, value_column
    )


def compare_rounds(current_df: DataFrame, past_df: DataFrame) -> DataFrame:
    """Join current (``_x``) and past (``_y``) rows by employee, including duplicates, and compute the change in pay."""
    shared_columns = ("row_no", "area", "performance", "potential", "annualized_rate")
    joined_df = join_with_suffixes(
        current_df.select("employee_id", *shared_columns, "total_adjustment"),
        past_df.select("employee_id", *shared_columns, "adjustment_diff", "grade"),
        "employee_id",
    )
    pay_change = expr("annualized_rate_x - annualized_rate_y")
    return joined_df.select(
        "employee_id",
        *(column + suffix for column in shared_columns for suffix in ("_x", "_y")),
        "total_adjustment",
        "adjustment_diff",
        "grade",
        pay_change.alias("pay_change"),
        percent(pay_change, "annualized_rate_y").alias("pay_change_pct"),
    )


def check_market_annualization(past_df: DataFrame, factor: float) -> DataFrame:
    """Multiply the market reference by ``factor`` for hourly grades and compare it with the supplied annual value."""
    market_ref = col("market_reference")
    return (
        past_df.filter("employee_id IS NOT NULL")
        .selectExpr(
            "row_no",
            "employee_id",
            "grade",
            "coalesce(contains(grade, 'Hourly'), false) AS is_hourly",
            "market_reference",
            "market_annualized",
        )
        .withColumn(
            "computed_annualized",
            when(col("is_hourly"), market_ref * factor).otherwise(market_ref),
        )
        .withColumn("difference", expr("computed_annualized - market_annualized"))
    )
