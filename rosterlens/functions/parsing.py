"""Strict parsing of strings into typed values.

Spark's casts are lenient: they accept '2021' as a date and '1f' as a number. HR extracts use such
cells for notes, so the format is validated before casting. Invalid values become null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from rosterlens.functions.numbers import null_if_not_finite

# Missing-value tokens used in the HR system's CSV exports.
MISSING_TOKENS = ("", "NA", "N/A", "NULL")

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,3})?\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null and leave other values unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return when(text.rlike(ISO_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(
            text.rlike(DECIMAL_PATTERN), null_if_not_finite(text.try_cast(data_type))
        )
    if isinstance(data_type, IntegralType):
        # Spreadsheets may write integers as '7.0' or '7E3'. Reject any nonzero fractional part, however small.
        decimal_value = text.try_cast("decimal(38, 18)")
        is_integer = (decimal_value == floor(decimal_value)) & (
            (decimal_value != 0) | ~text.rlike(r"\A[^eE]*[1-9]")
        )
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type)).when(
            text.rlike(DECIMAL_PATTERN) & is_integer, decimal_value.try_cast(data_type)
        )
    return text.try_cast(data_type)
