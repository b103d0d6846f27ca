import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, spark_partition_id
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType

from rosterlens.operators import joins, profiling
from rosterlens.operators.cleaning import (
    apply_types,
    first_per_key,
    find_duplicate_or_null_keys,
    key_report,
    summarize_duplicate_keys,
)
from rosterlens.operators.distributions import (
    auto_bin_count,
    auto_histogram,
    describe,
    fixed_histogram,
)
from rosterlens.operators.estimates import estimate_by_category
from rosterlens.operators.joins import (
    join_with_suffixes,
    lookup_join,
    many_to_many_join,
    salted_join,
    bloom_filter_join,
)
from rosterlens.operators.reshaping import count_all_combinations, pivot_mean
from rosterlens.operators.sketches import (
    approx_quantile_cuts,
    approx_profile,
    approx_frequent_values,
)
from rosterlens.plans.staff.queries import clean_colleagues
from rosterlens.plans.staff.records import clean_staff
from rosterlens.sources.tables import create_local_df, table_path
from rosterlens.workspace import materialize
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def facts(spark, monkeypatch, settings):
    """Disable auto-broadcast and AQE, and return skewed rows: a third have join key 7 and a third a null key."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(6000, numPartitions=24)
    return df.selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS card", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, facts, how):
    holders_df = create_local_df(
        spark,
        [(7, "a"), (7, "b"), (10, "c"), (None, "d"), (-1, "e")],
        "card bigint, holder string",
    )
    assert_same_rows(
        salted_join(facts, holders_df, "card", how),
        collect_rows(facts.join(holders_df, "card", how)),
    )


def max_partition_fraction(joined_df):
    """Return the fraction of a join's output rows that are in its largest partition."""
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("holder"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "columns", [["card", "id"], ["card"]], ids=["different rows", "exact copies"]
)
def test_salted_join_reduces_skew_from_hot_and_null_keys(spark, facts, columns):
    df = facts.select(columns)
    holders_df = spark.range(500).selectExpr("id AS card", "-id AS holder")
    assert max_partition_fraction(df.join(holders_df, "card", "left")) > 1 / 3
    assert max_partition_fraction(salted_join(df, holders_df, "card", "left")) < 1 / 4


@pytest.mark.parametrize(
    "broadcast_rows, join_node",
    [(1_000_000, "BroadcastHashJoin"), (1, "SortMergeJoin")],
)
def test_lookup_join_on_aggregate_avoids_skew_with_either_join_strategy(
    facts, monkeypatch, capsys, broadcast_rows, join_node
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    holders_df = facts.groupBy("card").agg(F.min("id").alias("holder"))
    joined_df = lookup_join(facts, holders_df, "card", "left")
    joined_df.explain()
    assert (
        join_node in capsys.readouterr().out
        and max_partition_fraction(joined_df) < 1 / 4
    )
    assert_same_rows(joined_df, collect_rows(facts.join(holders_df, "card", "left")))


@pytest.mark.parametrize(
    "bits_per_key", [1, 16], ids=["overfull filter", "roomy filter"]
)
def test_bloom_filter_join_matches_plain_join_and_restores_spark_conf(
    spark, facts, monkeypatch, bits_per_key
):
    monkeypatch.setattr(joins, "FILTER_BITS_PER_KEY", bits_per_key)
    holders_df = materialize(
        spark.range(500).selectExpr("id AS card", "-id AS holder")
    ).filter("holder > -64")
    original_conf = spark.conf.getAll
    assert_same_rows(
        bloom_filter_join(facts, holders_df, "card"),
        collect_rows(facts.join(holders_df, "card")),
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "bits_per_key", [16, 2**40], ids=["usual size", "beyond the cap"]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, bits_per_key
):
    monkeypatch.setattr(joins, "FILTER_BITS_PER_KEY", bits_per_key)
    keys_df = materialize(spark.range(0, 10_000, 50, numPartitions=1))
    matched_ids = {
        row.id
        for row in spark.range(10_000)
        .filter(joins.bloom_might_contain(keys_df, "id"))
        .collect()
    }
    assert matched_ids >= set(range(0, 10_000, 50)) and len(matched_ids) < 250


def make_cards(spark, rows_per_card, value_column):
    rows = [
        (card, i) for card, row_count in rows_per_card.items() for i in range(row_count)
    ]
    return create_local_df(spark, rows, f"card bigint, {value_column} int")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_hot_keys", [1_000, 2])
def test_many_to_many_join_matches_plain_join(
    spark, facts, monkeypatch, how, most_hot_keys
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", most_hot_keys)
    left_df = make_cards(spark, {1: 90, 2: 2, 3: 9, 4: 50, 6: 1, 7: 1, None: 40}, "id")
    right_df = make_cards(spark, {1: 2, 2: 90, 3: 10, 5: 50, 6: 1, None: 60}, "holder")
    assert_same_rows(
        many_to_many_join(left_df, right_df, "card", how),
        collect_rows(left_df.join(right_df, "card", how)),
    )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(1, 6000), (6000, 1), (70, 80)])
def test_many_to_many_join_reduces_skew_from_high_fanout_key(
    spark, facts, left_rows, right_rows
):
    unskewed_counts = dict.fromkeys(range(1, 2000), 1)
    left_df = make_cards(spark, unskewed_counts | {0: left_rows}, "id")
    right_df = make_cards(spark, unskewed_counts | {0: right_rows}, "holder")
    assert max_partition_fraction(left_df.join(right_df, "card", "left")) > 2 / 3
    assert (
        max_partition_fraction(many_to_many_join(left_df, right_df, "card", "left"))
        < 1 / 4
    )


def test_salting_rejects_join_types_that_would_duplicate_rows(facts):
    with pytest.raises(ValueError, match="inner, left, semi or anti"):
        salted_join(facts, facts, "card", "full")
    with pytest.raises(ValueError, match="inner or left"):
        many_to_many_join(facts, facts, "card", "semi")


def test_join_adds_suffixes_to_overlapping_columns(spark):
    left_df = create_local_df(
        spark, [(1, "new", 5)], "id int, area string, only_left int"
    )
    joined_df = join_with_suffixes(
        left_df, create_local_df(spark, [(1, "old")], "id int, area string"), "id"
    )
    assert joined_df.first().asDict() == {
        "id": 1,
        "area_x": "new",
        "only_left": 5,
        "area_y": "old",
    }


@pytest.fixture
def repeats(spark):
    rows = [
        (5, 1, "late"),
        (2, 1, None),
        (7, 1, None),
        (1, None, "x"),
        (3, None, "x"),
        (4, 2, "a"),
        (6, 2, "a"),
        (8, 3, "b"),
    ]
    return create_local_df(spark, rows, "row_no int, id int, note string")


def test_first_per_key_keeps_entire_first_row(repeats):
    assert_same_rows(
        first_per_key(repeats, "id"), [(2, 1, None), (4, 2, "a"), (8, 3, "b")]
    )


def test_duplicate_keys_are_counted_and_summarized(repeats):
    assert key_report(repeats, "id") == (2, 2, 3)
    assert key_report(repeats.limit(0), "id") == (0, 0, 0)
    assert_same_rows(
        summarize_duplicate_keys(repeats, "id"), [(1, 3, 2, 2, 7), (2, 2, 1, 4, 6)]
    )


@pytest.fixture
def odd_repeats(spark):
    # Synthetic data: row equality edge cases (nulls, NaN, signed zero, case) and duplicate or null row numbers.
    rows = [
        (1, 1, "a", None, 0.0),
        (2, 1, None, "a", 0.0),
        (3, 1, "", "a", 0.0),
        (4, 2, None, None, float("nan")),
        (5, 2, None, None, float("nan")),
        (7, 3, "a", "a", 0.0),
        (6, 3, "a", "a", -0.0),
        (8, 4, "b", "b", 1.0),
        (8, 4, "b", "b", 1.0),
        (9, 5, "c", "c", 1.0),
        (None, 5, "C", "c", 1.0),
        (10, 6, None, None, None),
        (11, None, "a", "a", 1.0),
        (12, None, "a", "a", 1.0),
    ]
    return materialize(
        create_local_df(
            spark, rows, "row_no int, id int, job string, plan string, pay double"
        )
    )


def test_duplicate_summary_handles_row_equality_edge_cases(odd_repeats):
    expected = [
        (1, 3, 3, 1, 3),
        (2, 2, 1, 4, 5),
        (3, 2, 1, 6, 7),
        (4, 2, 1, 8, 8),
        (5, 2, 2, 9, 9),
    ]
    assert_same_rows(summarize_duplicate_keys(odd_repeats, "id"), expected)


@pytest.mark.parametrize("kept", ["false", "id IS NULL", "id = 6"])
def test_no_duplicates_reported_for_empty_input_null_keys_or_unique_keys(
    odd_repeats, kept
):
    assert_same_rows(summarize_duplicate_keys(odd_repeats.filter(kept), "id"), [])


@pytest.mark.parametrize(
    ("kept", "counts"),
    [
        ("true", (2, 5, 6)),
        ("false", (0, 0, 0)),
        ("id = 6", (0, 0, 0)),
        ("row_no IN (10, 11)", (1, 0, 0)),
    ],
    ids=["odd rows", "no rows", "no repeats", "one null id"],
)
def test_cleaning_output_and_report_are_unchanged_when_unique_keys_skip_shuffle(
    spark, odd_repeats, tmp_path, caplog, kept, counts
):
    colleagues_df = (
        odd_repeats.filter(kept).withColumnRenamed("id", "id_win").drop("pay")
    )
    colleagues_df.write.parquet(table_path(str(tmp_path), "colleagues"))
    with caplog.at_level("INFO", "rosterlens"):
        cleaned_df = clean_colleagues(spark, str(tmp_path))
        expected_df = clean_staff(colleagues_df)
    assert cleaned_df.schema == expected_df.schema
    assert_same_rows(cleaned_df, collect_rows(expected_df))
    assert (
        "colleagues: %d rows have no id; %d ids repeat, in %d further rows" % counts
        in caplog.messages
    )


def test_saturated_bloom_filter_does_not_drop_or_duplicate_employees(
    facts, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_BITS_PER_KEY", 1)
    colleagues_df = facts.selectExpr(
        "id AS row_no", "if(id % 2 = 0, card, id) AS id_win", "'F' AS gender"
    )
    cleaned_df = clean_staff(
        colleagues_df, irregular=find_duplicate_or_null_keys(colleagues_df, "id_win")
    )
    expected_df = clean_staff(colleagues_df)
    assert cleaned_df.schema == expected_df.schema
    assert_same_rows(cleaned_df, collect_rows(expected_df))


def test_apply_types_casts_columns_preserves_categories_and_normalizes_other_strings(
    spark,
):
    rows = [(" 0.5 ", " Yes", " Front  END", 2**40), ("tbd", None, None, 3)]
    df = create_local_df(spark, rows, "fte string, flag string, job string, n bigint")
    typed_df = apply_types(
        df,
        {
            "fte": DoubleType(),
            "flag": StringType(),
            "n": IntegerType(),
            "absent": DateType(),
        },
    )
    assert_same_rows(
        typed_df, [(0.5, " Yes", "front end", None), (None, None, None, 3)]
    )


def test_count_all_combinations_zero_fills_observed_groups(spark):
    df = create_local_df(
        spark,
        [("a", 0, "x"), ("a", 0, "x"), ("a", 1, "z"), ("b", None, "y")],
        "area string, rank int, band string",
    )
    counts_df = count_all_combinations(
        df, ["area"], {"rank": [0, 1], "band": ["x", "y"]}, "n"
    )
    combinations = [
        (area, rank, band) for area in "ab" for rank in (0, 1) for band in "xy"
    ]
    assert_same_rows(
        counts_df,
        [
            (*combination, 2 * (combination == ("a", 0, "x")))
            for combination in combinations
        ],
    )
    assert_same_rows(
        count_all_combinations(df.limit(0), [], {"rank": [0, 1]}, "n"), [(0, 0), (1, 0)]
    )


def test_pivot_mean_distinguishes_null_from_zero(spark):
    df = create_local_df(
        spark,
        [("r", "A", 0), ("s", "other", 1), (None, "B", 1)],
        "index string, level string, value int",
    )
    assert collect_rows(
        pivot_mean(df, "index", "level", {"A": "a", "B": "b"}, "value")
    ) == [("r", 0.0, None)]


def make_series_df(spark, series):
    rows = [
        (name, value) for name, values in series.items() for value in [*values, None]
    ]
    return create_local_df(spark, rows, "name string, value double")


def test_describe_matches_numpy_even_with_large_offset(spark):
    rng = np.random.default_rng(1)
    series = {
        "ties": rng.integers(0, 9, 700) * 1.0,
        "offset": 1e9 + rng.normal(size=302),
        None: np.array([1.0, 4.0]),
    }
    expected = [
        (
            name,
            len(values),
            *map(
                float,
                (
                    values.mean(),
                    values.std(ddof=1),
                    *np.percentile(values, [0, 25, 50, 75, 100]),
                ),
            ),
        )
        for name, values in series.items()
    ]
    summary_df = describe(
        make_series_df(spark, series | {"one": [3.0], "none": []}), ["name"]
    )
    assert_same_rows(
        summary_df, [*expected, ("one", 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)]
    )


def test_histograms_match_numpy(spark):
    values = np.random.default_rng(2).lognormal(size=500)
    df = make_series_df(spark, {"pay": values, "none": []})
    for histogram_fn, bin_count in (
        (fixed_histogram, 10),
        (
            auto_histogram,
            auto_bin_count(
                500, np.ptp(values), np.ptp(np.percentile(values, [25, 75]))
            ),
        ),
    ):
        counts, edges = (array.tolist() for array in np.histogram(values, bin_count))
        assert_same_rows(
            histogram_fn(df, "name"),
            [("pay", i, edges[i], edges[i + 1], counts[i]) for i in range(bin_count)],
        )


def test_histograms_handle_constant_series(spark):
    df = make_series_df(spark, {"flat": [2.0, 2.0]})
    assert collect_rows(auto_histogram(df, "name")) == [("flat", 0, 2.0, 2.0, 2)]
    assert_same_rows(
        fixed_histogram(df, "name").filter("employees > 0"), [("flat", 5, 2.0, 2.1, 2)]
    )


@pytest.mark.parametrize(
    ("span", "quartile_range", "bins"),
    [(1, 1, 11), (4, 1, 21), (1000, 1, 64), (1, 0, 64), (0, 0, 1)],
)
def test_auto_bin_count_has_lower_and_upper_bounds(span, quartile_range, bins):
    assert auto_bin_count(1024, span, quartile_range) == bins


def test_profiling_returns_summary_rows_for_empty_input(spark):
    empty_df = create_local_df(spark, [], "pay double, start date")
    assert collect_rows(profiling.missing_rates(empty_df, ["start"])) == [
        ("start", 0, 0, None)
    ]
    assert collect_rows(profiling.mismatch_summary(empty_df, "start", "start")) == [
        (0, 0, 0, None, 0)
    ]
    assert_same_rows(
        profiling.profile_columns(empty_df),
        [(*column, 0, 0, 0, *[None] * 6) for column in empty_df.dtypes],
    )
    assert_same_rows(approx_profile(empty_df), [("pay", 0, 0, 0), ("start", 0, 0, 0)])
    assert (
        approx_quantile_cuts(empty_df, ["pay"]).isEmpty()
        and approx_frequent_values(empty_df, "pay", 0.1).isEmpty()
    )


def test_mismatch_summary_reports_false_on_tie(spark):
    day = dt.date(2020, 1, 1)
    df = create_local_df(
        spark, [(day, day), (day, None), (None, day)], "a date, b date"
    )
    assert collect_rows(profiling.mismatch_summary(df, "a", "b")) == [
        (2, 1, 2, False, 1)
    ]


def test_sketches_stay_within_error_bounds_when_over_capacity(spark):
    codes_df = spark.range(400_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 120 = 1 THEN 'rare' "
        "WHEN id % 300 = 2 THEN 'rarer' ELSE string(id) END AS code"
    )
    exact_counts = dict(codes_df.groupBy("code").count().filter("count > 1").collect())
    approx_counts = {
        code: count
        for code, count, _ in approx_frequent_values(codes_df, "code", 0.0045).collect()
    }
    assert approx_counts.keys() == {"", "rare"} and all(
        abs(approx_counts[code] - exact_counts[code]) <= 140 for code in approx_counts
    )
    assert approx_profile(codes_df).first().approx_distinct == pytest.approx(
        codes_df.distinct().count(), rel=0.03
    )


def test_estimate_by_category_supports_default_named_and_custom_estimators(spark):
    rows = [("Day", "x", pay) for pay in (1.0, 1.0, 3.0, 7.0, None)] + [
        ("day ", "y", 5.0),
        (None, "z", 9.0),
    ]
    staff_df = apply_types(
        create_local_df(spark, rows, "shift string, notes string, pay double"),
        {"shift": StringType()},
    )
    expected_means = [
        ("shift", "Day", "mean", 4, 3.0),
        ("shift", "day ", "mean", 1, 5.0),
    ]
    assert_same_rows(estimate_by_category(staff_df, "pay"), expected_means)
    named_df = estimate_by_category(staff_df, "pay", ["median", "stddev"]).select(
        "estimator", "estimate"
    )
    assert_same_rows(
        named_df,
        [("median", 2.0), ("stddev", 8**0.5), ("median", 5.0), ("stddev", None)],
    )
    custom_df = estimate_by_category(
        staff_df,
        "pay",
        {"mode": lambda value_counts: max_by(value_counts.value, value_counts.copies)},
        ["notes"],
    )
    assert_same_rows(
        custom_df.select("category", "estimate"), [("x", 1.0), ("y", 5.0), ("z", 9.0)]
    )
