"""Fiscal calendar lookups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

YEAR_AND_WEEK = {"yr_num": "year", "wk_of_yr_num": "week"}
YEAR_AND_PERIOD = {"yr_num": "yr_num", "pd_of_yr_num": "pd_of_yr_num"}


def with_fiscal_columns(
    df: DataFrame, calendar: DataFrame, date_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Left join the calendar columns in ``aliases`` (source to output name) on ``date_col``; unmatched dates get nulls.

    The calendar has one row per day regardless of data volume, so it is always broadcast.
    """
    lookup = calendar.select(
        col("cal_dt").alias(date_col),
        *(col(source).alias(name) for source, name in aliases.items())
    )
    return df.join(broadcast(lookup), date_col, "left")
