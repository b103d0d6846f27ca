"""Completeness and redundancy checks for service dates. Inputs must have one row per employee."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from rosterlens.operators import profiling
from rosterlens.operators.distributions import QUARTILES, describe
from rosterlens.operators.reshaping import to_long
from rosterlens.sources.tables import create_local_df

OPTIONAL_DATES = (
    "benefits_service_date",
    "comp_change_date",
    "first_day_of_leave",
    "company_service_date",
    "job_profile_start_date",
)
# Maps each service date column to the base date column it may duplicate.
BASE_DATES = {
    "benefits_service_date": "original_hire_date",
    "job_profile_start_date": "original_hire_date",
    "comp_change_date": "termination_date",
    "first_day_of_leave": "termination_date",
}


def summarize_missing_dates(staff_df: DataFrame) -> DataFrame:
    """Return the null rate of each optional date column."""
    return profiling.missing_rates(staff_df, OPTIONAL_DATES)


def summarize_date_gaps(staff_df: DataFrame) -> DataFrame:
    """Compute summary statistics for the gap in days between each service date and its base date."""
    gap_exprs = {
        column: datediff(column, base_column)
        for column, base_column in BASE_DATES.items()
    }
    stats_df = describe(
        to_long(staff_df, gap_exprs, ("column_name", "value"), "double"),
        ["column_name"],
    )
    pairs_df = create_local_df(
        staff_df.sparkSession,
        BASE_DATES.items(),
        "column_name string, base_column string",
    )
    return pairs_df.join(stats_df, "column_name", "left").selectExpr(
        *pairs_df.columns,
        "coalesce(n, 0) AS gaps",
        "mean",
        "stddev",
        "int(lowest) AS min_days",
        *QUARTILES,
        "int(highest) AS max_days",
    )


def summarize_tenure_agreement(staff_service_df: DataFrame) -> DataFrame:
    """Return the match rates between the HR system's length-of-service values and tenure computed from dates."""
    return profiling.agreement_rates(
        staff_service_df, ["time_in_position", "years_of_service"], expected="tenure"
    )


def summarize_service_date_mismatches(staff_df: DataFrame) -> DataFrame:
    """Summarize mismatches between the company service date and the original hire date."""
    return profiling.mismatch_summary(
        staff_df, "company_service_date", "original_hire_date"
    )
