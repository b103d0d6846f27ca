"""Replay a stored table into an incremental job in its original arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

NUM_DELIVERIES = 3


def split_into_deliveries(
    df: DataFrame, arrival_col: str, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into ``num_deliveries`` consecutive, similarly sized ranges of the non-null ``arrival_col``."""
    if num_deliveries == 1:
        return [df]
    fractions = [index / num_deliveries for index in range(1, num_deliveries)]
    # Collect the bounds as strings to avoid converting timestamps to Python's local time zone.
    quantiles = df.agg(
        percentile_approx(arrival_col, fractions, 100).cast("array<string>")
    ).first()[0] or [None] * len(fractions)
    bounds = [
        lit(quantile).cast(df.schema[arrival_col].dataType) for quantile in quantiles
    ]
    cutoff_filters = [
        lit(False),
        *(col(arrival_col) <= bound for bound in bounds),
        lit(True),
    ]
    return [
        df.filter(current & ~previous) for previous, current in pairwise(cutoff_filters)
    ]
