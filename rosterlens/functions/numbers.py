"""Ratios and odds. Division by zero returns null, which keeps infinities out of bands and means."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, try_divide, when


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``. Dividing first matters for floating-point rounding at band edges."""
    return try_divide(numerator, denominator) * 100


def null_if_not_finite(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))
