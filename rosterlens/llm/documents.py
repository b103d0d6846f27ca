"""Helpers for keying documents and applying operator results to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from rosterlens.operators.joins import broadcast_if_small

# Never null, so they are safe as join keys. ``doc_key`` orders documents by id, nulls last.
KEY_COLUMNS = ["doc_key", "text_key"]
MAX_KEY = 2**63 - 1


def select_keyed_documents(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only the key columns, ``doc_id``, a non-null ``text`` and ``extra_columns``, to avoid name collisions."""
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        coalesce(doc_id, lit(MAX_KEY)).alias("doc_key"),
        xxhash64(text).alias("text_key"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        *extra_columns,
    )


def row_struct() -> Column:
    """Pack all input columns into the struct ``row``. Unpack it with ``select("row.*")``."""
    return struct("*").alias("row")


def drop_documents(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose key is not in the materialized DataFrame ``drop_keys``."""
    return (
        select_keyed_documents(docs, row_struct())
        .join(broadcast_if_small(drop_keys.select(*KEY_COLUMNS)), KEY_COLUMNS, "anti")
        .select("row.*")
    )
