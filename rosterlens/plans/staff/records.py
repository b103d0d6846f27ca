"""Deduplication, cleaning and derived metrics for employee records."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

from rosterlens.functions.dates import rounded_years_between
from rosterlens.functions.text import yes_flag
from rosterlens.operators.cleaning import (
    apply_types,
    first_per_key,
    split_by_key_uniqueness,
)

# Demographic extract columns grouped by type. Unlisted string columns are treated as free text.
DATE_COLUMNS = (
    "hire_date",
    "original_hire_date",
    "position_date",
    "benefits_service_date",
    "comp_change_date",
    "first_day_of_leave",
    "company_service_date",
    "job_profile_start_date",
    "date_of_birth",
    "termination_date",
    "seniority_date",
    "salary_continuance",
)
NUMBER_COLUMNS = (
    "base_pay",
    "weekly_hours",
    "time_in_position",
    "years_of_service",
    "fte",
)
CATEGORY_COLUMNS = (
    "terminated",
    "termination_category",
    "time_type",
    "employee_type",
    "gender",
    "pay_group",
    "meal_flag",
    "on_leave",
    "is_union",
    "supervisory_org_subtype",
)
COLLEAGUE_TYPES = {
    "id_win": LongType(),
    **dict.fromkeys(DATE_COLUMNS, DateType()),
    **dict.fromkeys(NUMBER_COLUMNS, DoubleType()),
    **dict.fromkeys(CATEGORY_COLUMNS, StringType()),
}
COLLEAGUE_RENAMES = {"org_subtype": "supervisory_org_subtype"}
# The employee id and the columns derived by with_service_columns.
SERVICE_COLUMNS = (
    "id_win",
    "terminated",
    "reference_date",
    "tenure",
    "age",
    "promotion",
)


def staff(colleagues_df: DataFrame) -> DataFrame:
    """Deduplicate the demographic extract, keeping each employee's first row unchanged."""
    return first_per_key(colleagues_df, "id_win")


def clean_staff(
    colleagues_df: DataFrame,
    types: Mapping[str, DataType] = COLLEAGUE_TYPES,
    irregular: DataFrame | None = None,
) -> DataFrame:
    """Keep each employee's first row, cast its columns and normalize free text. Nulls are not filled from later rows.

    Pass the output of ``find_duplicate_or_null_keys`` as ``irregular`` to skip the shuffle for rows with a unique
    id. This costs a second scan and is worthwhile when most columns are selected.
    """
    if irregular is None:
        deduped_df = staff(colleagues_df)
    else:
        unique_df, remaining_df = split_by_key_uniqueness(
            colleagues_df, "id_win", irregular
        )
        deduped_df = unique_df.unionByName(staff(remaining_df))
    return apply_types(deduped_df.withColumnsRenamed(COLLEAGUE_RENAMES), types)


def deduplicate_pay_round(adjustments_df: DataFrame) -> DataFrame:
    """Return each employee's first row in a pay round."""
    return first_per_key(adjustments_df, "employee_id")


def left_involuntarily() -> Column:
    """Return a predicate for the 'Involuntary' category. It is null-safe, so negating it keeps active staff."""
    return col("termination_category").eqNullSafe("Involuntary")


def with_service_columns(
    staff_df: DataFrame, today: dt.date, tenure_start_column: str = "hire_date"
) -> DataFrame:
    """Add ``tenure`` and ``age`` in whole years and a ``promotion`` flag, and convert ``terminated`` to 0/1.

    Years are computed as of ``reference_date``: the termination date if present, otherwise ``today``.
    ``promotion`` is true if the current position started after the original hire date.
    """
    return staff_df.withColumn(
        "reference_date", coalesce("termination_date", lit(today))
    ).withColumns(
        {
            "terminated": yes_flag("terminated"),
            "tenure": rounded_years_between(tenure_start_column, "reference_date"),
            "age": rounded_years_between("date_of_birth", "reference_date"),
            "promotion": expr("coalesce(position_date > original_hire_date, false)"),
        }
    )


def compute_yearly_turnover(
    staff_df: DataFrame, today: dt.date, years: int = 3
) -> DataFrame:
    """Count hires, leavers and involuntary leavers in each of the last ``years`` calendar years, up to ``today``."""

    def build_year_counts(years_back: int) -> Column:
        year = today.year - years_back
        date_range = dt.date(year, 1, 1), min(dt.date(year, 12, 31), today)
        terminated_in_year = (col("terminated") == "Yes") & col(
            "termination_date"
        ).between(*date_range)
        return struct(
            lit(year).alias("year"),
            lit(years_back).alias("years_back"),
            count_if(col("hire_date").between(*date_range)).alias("hires"),
            count_if(terminated_in_year).alias("leavers"),
            count_if(terminated_in_year & left_involuntarily()).alias(
                "involuntary_leavers"
            ),
        )

    return staff_df.agg(
        array(*map(build_year_counts, range(years))).alias("years")
    ).select(inline("years"))
