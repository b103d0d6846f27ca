import hashlib
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from rosterlens.operators import positions, sampling
from rosterlens.operators.positions import (
    equal_count_rank,
    find_keys_at_positions,
    number_rows,
    running_totals,
    sort_key,
)
from rosterlens.operators.sampling import train_validation_test_split, sample_per_class
from rosterlens.operators.sketches import approx_rank
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return 1,000 rows with half in one group, some null group keys, and many tied scores."""
    return spark.range(1000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'large' WHEN id % 7 = 0 THEN NULL ELSE string(id % 31) END AS team",
        "double(if(id % 3 = 0, 5, id * 37 % 11)) AS score",
    )


def test_number_rows_matches_row_number_window(skewed):
    order = [desc("score"), "id"]
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("team").orderBy(*order))
    )
    assert_same_rows(
        number_rows(skewed, "place", order, by=["team"]), collect_rows(expected_df)
    )


def test_unordered_row_numbers_are_consecutive_with_duplicate_rows(skewed):
    numbered_df = number_rows(
        skewed.where("id < 100 OR id > 700").select("team"), "row_id"
    )
    assert sorted(row.row_id for row in numbered_df.collect()) == list(range(1, 400))


def test_number_rows_handles_empty_input(skewed):
    numbered_df = number_rows(skewed.limit(0), "place", ["id"])
    assert numbered_df.columns == [*skewed.columns, "place"] and numbered_df.isEmpty()


def test_running_totals_match_window_sums(skewed):
    window = Window.partitionBy("team")
    expected_df = skewed.select(
        "id",
        F.sum("score").over(window.orderBy("id")) - col("score"),
        F.sum("score").over(window),
    )
    totals_df = running_totals(skewed, ["score"], order=["id"], by=["team"])
    assert_same_rows(
        totals_df.select("id", "score_before", "score_total"), collect_rows(expected_df)
    )


@pytest.mark.parametrize("keys_per_task", [1_000, 100])
def test_direct_and_iterative_key_search_match_full_sort(
    spark, skewed, monkeypatch, keys_per_task
):
    monkeypatch.setattr(positions, "KEYS_PER_TASK", keys_per_task)
    monkeypatch.setattr(positions, "PIVOT_CANDIDATES", 100)
    sorted_keys = sorted((-row.score, row.id) for row in skewed.collect())
    target_positions = [999, 0, 500, 501, 500]
    key_cols = find_keys_at_positions(
        skewed, sort_key(-col("score"), col("id")), target_positions, 1000
    )
    assert [tuple(key) for key in spark.range(1).select(*key_cols).first()] == [
        sorted_keys[i] for i in target_positions
    ]


def test_key_search_handles_position_outside_pivot_range(spark, skewed, monkeypatch):
    monkeypatch.setattr(positions, "KEYS_PER_TASK", 500)
    monkeypatch.setattr(positions, "PIVOT_CANDIDATES", 400)
    (key_col,) = find_keys_at_positions(
        skewed, sort_key(col("id")), [700], 1000, pivots=[(10,), (20,)]
    )
    assert spark.range(1).select(key_col).first()[0] == (700,)


def test_key_search_terminates_with_duplicate_keys(spark, skewed, monkeypatch):
    monkeypatch.setattr(positions, "KEYS_PER_TASK", 40)
    monkeypatch.setattr(positions, "PIVOT_CANDIDATES", 40)
    sorted_keys = sorted(row.score for row in skewed.collect())
    target_positions = [0, 500, 999]
    key_cols = find_keys_at_positions(
        skewed, sort_key(col("score")), target_positions, 1000
    )
    assert [score for (score,) in spark.range(1).select(*key_cols).first()] == [
        sorted_keys[i] for i in target_positions
    ]


@pytest.mark.parametrize("row_count", [2, 3, 5, 6, 7, 9, 11, 103])
def test_equal_count_rank_matches_pandas_qcut(spark, row_count):
    df = spark.range(row_count)
    ranked_df = df.select("id", equal_count_rank(df, sort_key(col("id")), row_count))
    assert_same_rows(
        ranked_df, enumerate(pd.qcut(range(row_count), 5, labels=False).tolist())
    )


@pytest.mark.parametrize("row_count", [0, 1])
def test_ranking_handles_empty_and_single_row_input(spark, row_count):
    df = spark.range(row_count).withColumn("score", lit(0.5))
    ranks_df = df.select(
        equal_count_rank(df, sort_key(col("id")), row_count),
        approx_rank(df, "score", "id"),
    )
    assert collect_rows(ranks_df) == [(0, 0)] * row_count


@pytest.mark.parametrize(
    "score", ["0.25D", "if(id % 3 = 0, 0.5D, id % 1000 / 1000)", "id / 30000"]
)
def test_approx_rank_splits_tied_scores_across_quintiles(spark, score):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "id * id AS employee", f"{score} AS score"
    )
    ranked_df = df.withColumn("rank", approx_rank(df, "score", "employee")).orderBy(
        desc("score"), "employee"
    )
    ranks = [rank for _, _, rank in collect_rows(ranked_df)]
    assert ranks == sorted(ranks)
    assert all(abs(ranks.index(k) - k * 6000) <= 30 for k in range(1, 5))


def sort_by_seeded_hash(ids, seed):
    return sorted(
        ids, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


@pytest.mark.parametrize(
    ("row_count", "partitions", "keys_per_task"),
    [
        (1000, 1, 1000),
        (1000, 7, 1000),
        (1000, 7, 250),
        (7, 2, 1000),
        (4, 2, 1000),
        (3, 2, 1000),
        (0, 1, 1000),
    ],
)
def test_split_has_exact_sizes_under_any_partitioning(
    spark, monkeypatch, row_count, partitions, keys_per_task
):
    monkeypatch.setattr(positions, "KEYS_PER_TASK", keys_per_task)
    df = spark.range(row_count).repartition(partitions)
    train_val_ids = sort_by_seeded_hash(
        sort_by_seeded_hash(range(row_count), 100)[: 3 * row_count // 10], 101
    )
    split_by_id = {
        key: "train" if i < 4 * len(train_val_ids) // 5 else "validation"
        for i, key in enumerate(train_val_ids)
    }
    split_df = df.select("id", train_validation_test_split(df, "id", row_count))
    assert_same_rows(
        split_df, [(key, split_by_id.get(key, "test")) for key in range(row_count)]
    )


def test_split_allows_empty_test_set(spark):
    df = spark.range(10)
    split_df = df.select(
        train_validation_test_split(df, "id", 10, held_share=Fraction(1))
    )
    assert Counter(split for (split,) in split_df.collect()) == {
        "train": 8,
        "validation": 2,
    }


@pytest.mark.parametrize("window_limit", [1_000, 0])
def test_sample_per_class_is_exact_deterministic_and_keeps_all_rows_of_small_classes(
    spark, monkeypatch, window_limit
):
    monkeypatch.setattr(sampling, "WINDOW_LIMIT_ROWS", window_limit)
    df = spark.range(200).selectExpr("id", "int(id < 3) AS label").repartition(4)
    ids_by_label = {
        1: sort_by_seeded_hash(range(3), 9),
        0: sort_by_seeded_hash(range(3, 200), 9)[:5],
    }
    expected = [
        (key, label, draw_no)
        for label, keys in ids_by_label.items()
        for draw_no, key in enumerate(keys, start=1)
    ]
    assert_same_rows(sample_per_class(df, "label", "id", size=5, seed=9), expected)
