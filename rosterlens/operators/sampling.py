"""Reproducible random splits and samples of exact size.

Rows are selected by a hash of the seed and their key, so results depend on neither row order nor
partitioning, and a retried task selects the same rows.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, lit, md5, row_number, when

from rosterlens.operators.positions import find_keys_at_positions, number_rows, sort_key

# Up to this many rows per group, Spark applies the window group limit within each partition before the shuffle.
WINDOW_LIMIT_ROWS = 1_000


def random_sort_key(key: str, seed: int) -> Column:
    """Build a pseudorandom sort key: the MD5 of 'seed:key', with the key itself as a tie-breaker."""
    return sort_key(_digest(key, seed), col(key))


def _digest(key: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def train_validation_test_split(
    rows: DataFrame,
    key: str,
    row_count: int,
    held_share: Fraction = Fraction(3, 10),
    train_share: Fraction = Fraction(4, 5),
    seeds: tuple[int, int] = (100, 101),
) -> Column:
    """Assign each row to the 'train', 'validation' or 'test' split. ``key`` must be unique.

    The first sample reserves ``held_share`` of the rows, rounded down, for training and validation; the
    rest are the test set. The second assigns ``train_share`` of the reserved rows to training.
    """
    train_val_count = int(row_count * held_share)
    is_train_val = _is_in_first_n(
        rows, random_sort_key(key, seeds[0]), train_val_count, row_count
    )
    is_train = _is_in_first_n(
        rows.filter(is_train_val),
        random_sort_key(key, seeds[1]),
        int(train_val_count * train_share),
        train_val_count,
    )
    return when(~is_train_val, "test").when(is_train, "train").otherwise("validation")


def _is_in_first_n(
    rows: DataFrame, random_key: Column, size: int, row_count: int
) -> Column:
    if size >= row_count:
        return lit(True)
    # Digests are uniformly distributed, so the cutoff lies within six standard deviations of its expected quantile.
    quantiles = (size / row_count + sign * 3 / math.sqrt(row_count) for sign in (-1, 1))
    pivots = [(f"{int(q * 16**32):032x}", None) for q in quantiles if 0 < q < 1]
    (cutoff_key,) = find_keys_at_positions(rows, random_key, [size], row_count, pivots)
    return random_key < cutoff_key


def sample_per_class(
    rows: DataFrame, label_col: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows per class, numbered by ``draw_no``. Smaller classes are returned in full."""
    # Store the digest in a column so it is computed once per row rather than in every sort comparison.
    hashed_df = rows.withColumn("_digest", _digest(key, seed))
    order = ["_digest", key]
    if size <= WINDOW_LIMIT_ROWS:
        ranked_df = hashed_df.withColumn(
            "draw_no", row_number().over(Window.partitionBy(label_col).orderBy(*order))
        )
    else:
        ranked_df = number_rows(hashed_df, "draw_no", order, by=[label_col])
    return ranked_df.filter(col("draw_no") <= size).select(
        *rows.columns, col("draw_no").cast("int")
    )
