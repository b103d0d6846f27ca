"""Data-quality queries over the tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import profiling
from rosterlens.operators.cleaning import (
    find_duplicate_key_rows,
    summarize_duplicate_keys,
)
from rosterlens.operators.reshaping import union_tables
from rosterlens.plans import EXPORT_DATE
from rosterlens.plans.quality import service_dates
from rosterlens.plans.staff import records
from rosterlens.sources.tables import read_table, replace_table

EMPLOYEE_KEYS = {
    "colleagues": "id_win",
    "past_adjustments": "employee_id",
    "current_adjustments": "employee_id",
}
CODED_COLUMNS = {
    "colleagues": (
        "compensation_plan",
        "meal_flag",
        "on_leave",
        "org_subtype",
        "terminated",
    ),
    "past_adjustments": ("potential", "performance"),
    "current_adjustments": ("potential",),
}
COUNTED_COLUMNS = (
    "terminated",
    "termination_category",
    "job_function",
    "time_type",
    "employee_type",
    "gender",
    "pay_group",
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw extract and past pay round: type, counts, range, mean and standard deviation."""
    profiles_by_table = {
        table: profiling.profile_columns(
            read_table(spark, data_dir, table).drop("row_no")
        )
        for table in ("colleagues", "past_adjustments")
    }
    return union_tables(profiles_by_table, "table_name")


def unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct values of the coded columns, including null, to reveal inconsistent spellings."""
    return profiling.unique_values(
        {
            table: read_table(spark, data_dir, table).select(*columns)
            for table, columns in CODED_COLUMNS.items()
        }
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per value of the outcome and categorical columns, ranked by descending frequency."""
    return profiling.value_counts(_load_staff(spark, data_dir), COUNTED_COLUMNS)


def duplicate_keys(
    spark: SparkSession, data_dir: str, rows_prefix: str | None = None
) -> DataFrame:
    """Report the duplicate employee ids in each input table and whether their rows conflict.

    If ``rows_prefix`` is set, also write the full rows for these ids to tables named ``<rows_prefix><input>``.
    """
    reports_by_table = {}
    for table, key in EMPLOYEE_KEYS.items():
        df = read_table(spark, data_dir, table)
        reports_by_table[table] = summarize_duplicate_keys(df, key).withColumnRenamed(
            key, "employee_id"
        )
        if rows_prefix is not None:
            replace_table(find_duplicate_key_rows(df, key), f"{rows_prefix}{table}")
    return union_tables(reports_by_table, "table_name")


def duplicate_key_rows(
    spark: SparkSession, data_dir: str, table: str = "colleagues"
) -> DataFrame:
    """Return all rows with a duplicate id in ``table`` (the demographic extract by default) for manual review."""
    return find_duplicate_key_rows(
        read_table(spark, data_dir, table), EMPLOYEE_KEYS[table]
    )


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of each optional service date in the staff records."""
    return service_dates.summarize_missing_dates(_load_staff(spark, data_dir))


def date_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps in days between related service dates. Low variance indicates a redundant date column."""
    return service_dates.summarize_date_gaps(_load_staff(spark, data_dir))


def tenure_agreement(
    spark: SparkSession, data_dir: str, today: dt.date = EXPORT_DATE
) -> DataFrame:
    """Return the match rates between the HR system's length-of-service values and tenure computed from dates."""
    return service_dates.summarize_tenure_agreement(
        records.with_service_columns(_load_staff(spark, data_dir), today)
    )


def mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mismatches between the company service date and the original hire date."""
    return service_dates.summarize_service_date_mismatches(_load_staff(spark, data_dir))


def _load_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.staff(read_table(spark, data_dir, "colleagues"))
