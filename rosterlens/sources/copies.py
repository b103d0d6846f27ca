"""Utilities for copying and sampling tables."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlens.sources.tables import read_source, replace_table


def copy_table(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Create or replace ``destination`` as a full copy of ``source``, and read it back by name."""
    return replace_table(read_source(spark, source), destination)


def copy_samples(
    tables: Mapping[str, DataFrame],
    prefix: str,
    sample_date: dt.date,
    row_count: int = 10,
    date_column: str = "trans_dt",
) -> dict[str, DataFrame]:
    """Verify access to each table by copying a sample of its rows into the table ``<prefix><name>``.

    Tables that have ``date_column`` are filtered to ``sample_date``, so the check scans only one partition.
    """
    samples = {}
    for name, df in tables.items():
        filtered_df = (
            df.filter(col(date_column) == sample_date)
            if date_column in df.columns
            else df
        )
        samples[name] = replace_table(filtered_df.limit(row_count), f"{prefix}{name}")
    return samples
