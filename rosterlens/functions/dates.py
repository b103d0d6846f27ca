"""Column expressions for dates."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, lit, month, rint, year


def rounded_years_between(start: Column | str, end: Column | str) -> Column:
    """Return the years between two dates, computed from calendar months and rounded half to even.

    The day of the month is ignored. Differences of 6, 18 and 30 months round to 0, 2 and 2 years.
    """
    months = (year(end) - year(start)) * 12 + month(end) - month(start)
    return rint(months / 12).cast("int")


def in_trailing_days(col_name: str, end_date: dt.date, days_back: int) -> Column:
    """Check whether a date column is between ``end_date - days_back`` and ``end_date``, inclusive.

    Both bounds are literals, so the predicate supports partition and row group pruning.
    """
    return col(col_name).between(date_sub(lit(end_date), days_back), end_date)
