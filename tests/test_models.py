import math
import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rosterlens.operators import logistic
from rosterlens.operators.evidence import separation_metrics, woe_table
from rosterlens.operators.levels import learn_vocabulary, one_hot_encode
from rosterlens.operators.logistic import fit_logistic
from rosterlens.operators.optimal_bins import (
    Prebins,
    optimal_bounds_by_size,
    categorical_bins,
    numeric_bins,
)
from rosterlens.operators.prebinning import tree_prebins
from rosterlens.operators.scorecard import Scorecard
from rosterlens.plans.attrition.diagnostics import (
    compute_confusion_by_split,
    get_top_bottom_coefficients,
)
from rosterlens.plans.attrition.risk import Cohort
from rosterlens.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, fit_ridge_logistic, collect_rows


def make_staff(spark, class_counts_by_level):
    rows = [
        (level, label)
        for level, counts in class_counts_by_level.items()
        for label in (0, 1)
        for _ in range(counts[label])
    ]
    return create_local_df(spark, rows, "shift string, left int")


def test_woe_and_separation_metrics_match_hand_computed_values(spark):
    woe_df = woe_table(
        make_staff(spark, {"A": (30, 10), "B": (10, 30), None: (5, 0)}),
        ["shift"],
        "left",
    )
    woe = math.log(3)
    assert_same_rows(
        woe_df,
        [("shift", "A", 40, 10, woe, woe / 2), ("shift", "B", 40, 30, -woe, woe / 2)],
    )
    divergence = 0.75 * math.log(1.5) + 0.25 * math.log(0.5)
    assert_same_rows(
        separation_metrics(woe_df), [("shift", 2, woe, divergence, 0.5, 0.5)]
    )


def test_woe_is_null_for_single_class_levels_and_features(spark):
    pure_levels_df = woe_table(
        make_staff(spark, {"A": (3, 0), "B": (0, 2)}), ["shift"], "left"
    )
    assert_same_rows(pure_levels_df.select("woe", "iv"), [(None, None)] * 2)
    assert_same_rows(
        separation_metrics(pure_levels_df), [("shift", 2, 0.0, math.log(2), 1.0, 1.0)]
    )
    no_leavers_df = woe_table(make_staff(spark, {"A": (3, 0)}), ["shift"], "left")
    assert collect_rows(separation_metrics(no_leavers_df)) == [
        ("shift", 1, None, None, None, None)
    ]


def test_smoothing_gives_pure_levels_finite_woe_and_preserves_counts(spark):
    woe_df = woe_table(
        make_staff(spark, {"A": (3, 0), "B": (0, 3)}), ["shift"], "left", smoothing=0.5
    )
    woe = math.log(7)
    assert_same_rows(
        woe_df,
        [("shift", "A", 3, 0, woe, 0.75 * woe), ("shift", "B", 3, 3, -woe, 0.75 * woe)],
    )


@pytest.mark.parametrize(
    ("row_count", "leaver_share"), [(12, 0.5), (60, 0.4), (300, 0.2), (20, 0.0)]
)
def test_optimal_bins_match_brute_force(spark, row_count, leaver_share):
    rng = random.Random(row_count)
    labels = [int(rng.random() < leaver_share) for _ in range(row_count)]
    features = {
        "absent": [None] * row_count,
        "constant": [1] * row_count,
        "decisive": labels,
    }
    for i in range(30):
        spread, effect = rng.choice([2, 4, 9, 14]), rng.choice([-2, -1, 0, 1, 2])
        features[f"f{i}"] = [
            None if rng.random() < 0.05 else rng.randrange(spread) + effect * label
            for label in labels
        ]
    df = create_local_df(
        spark,
        zip(labels, *features.values()),
        ", ".join(f"{name} int" for name in ["left", *features]),
    )

    def compute_expected_bins(search, convert):
        feature_values = {
            name: [None if value is None else convert(value) for value in values]
            for name, values in features.items()
        }
        return [
            (name, *row)
            for name, values in feature_values.items()
            for row in search(list(zip(values, labels)))
        ]

    assert_same_rows(
        numeric_bins(df, list(features), "left"),
        compute_expected_bins(brute_force.numeric_bins, float),
    )
    for trend, pattern in {
        "rising": "u*",
        "peak": "u*d*",
        "turning": "u*d*|d*u*",
    }.items():
        expected = compute_expected_bins(
            partial(brute_force.numeric_bins, course=pattern), float
        )
        assert_same_rows(
            numeric_bins(df, list(features), "left", trend=trend), expected
        )
    expected = compute_expected_bins(
        partial(brute_force.numeric_bins, find_cuts=brute_force.tree_cuts), float
    )
    assert_same_rows(
        numeric_bins(df, list(features), "left", prebinning=tree_prebins), expected
    )
    assert_same_rows(
        categorical_bins(df, list(features), "left"),
        compute_expected_bins(brute_force.categorical_bins, str),
    )


@pytest.mark.parametrize("seed", range(30))
def test_pruned_bin_boundary_search_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    employees = rng.zipf(1.3, size=rng.choice([30, 600])).clip(max=3000)
    levels = pd.DataFrame(
        {
            "employees": employees,
            "leavers": rng.binomial(employees, rng.beta(1, 3, len(employees))),
        }
    )
    counts_by_rate = levels.groupby(levels.leavers / levels.employees).sum()
    prebins = Prebins(counts_by_rate, counts_by_rate)
    max_bins = rng.choice([3, 20, 50])

    best = {prebins.count: (0.0, (prebins.count,))}
    for start in reversed(range(prebins.count)):
        ends = [
            end
            for end in best
            if max_bins * prebins.counts(start, end)[0] >= employees.sum()
        ]
        gains = prebins.information(start, np.array(ends, dtype=int))
        candidates = [
            (gain + best[end][0], (start, *best[end][1]))
            for gain, end in zip(gains, ends)
        ]
        best[start] = max(candidates, default=(-math.inf, ()))
    assert optimal_bounds_by_size(prebins, max_bins) == best[0][1]


@pytest.mark.parametrize(
    "levels", [[], ["A", "B", "unseen"]], ids=["numbers", "numbers and levels"]
)
@pytest.mark.parametrize(("direct_patterns", "tolerance"), [(10**6, 1e-9), (10, 1e-5)])
def test_both_solvers_match_row_level_reference_fit(
    spark, monkeypatch, direct_patterns, tolerance, levels
):
    monkeypatch.setattr(logistic, "DIRECT_PATTERNS", direct_patterns)
    rng = np.random.default_rng(3)
    features = rng.normal(size=(400, 2)).round(1)
    labels = (rng.random(400) < 1 / (1 + np.exp(1 - features @ [2, -1]))).astype(int)
    shifts = rng.choice(["A", "B", "unlisted", None], size=400)
    rows = zip(*features.T.tolist(), shifts, labels.tolist())
    df = create_local_df(spark, rows, "a double, b double, shift string, left int")
    fit = fit_logistic(df, "left", ["a", "b"], {"shift": levels})
    expected = fit_ridge_logistic(
        np.column_stack([features, *(shifts == level for level in levels)]), labels
    )
    assert [fit.intercept, *fit.coefficients] == pytest.approx(expected, abs=tolerance)
    assert fit.training_rows == 400


def test_coefficients_stay_finite_under_perfect_separation(spark):
    df = spark.range(2_000_000).selectExpr(
        "string(id % 2) AS shift", "int(id % 2) AS left"
    )
    model = Scorecard.fit(df, "left", {"shift": ["0", "1"]})
    weight = model.coefficients["shift"]["1"]
    assert weight == pytest.approx(1_000_000 / (1 + math.exp(weight)), abs=1e-6)
    assert model.intercept == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("counts", [{"A": (4, 0)}, {"A": (0, 4)}, {}])
def test_fit_requires_both_classes(spark, counts):
    with pytest.raises(ValueError, match="both outcomes"):
        Scorecard.fit(make_staff(spark, counts), "left", {"shift": ["A"]})


@pytest.fixture(params=[64, 0], ids=["inline", "joined"])
def either_lookup(request, monkeypatch):
    monkeypatch.setattr("rosterlens.operators.levels.LISTED_LEVELS", request.param)


def test_unseen_and_null_levels_do_not_affect_score(spark, tmp_path, either_lookup):
    vocabulary = learn_vocabulary(
        make_staff(spark, dict.fromkeys("ABC", (1, 0))), ["shift"]
    )
    model = Scorecard.fit(
        make_staff(spark, {"A": (9, 1), "B": (2, 5), None: (3, 3)}), "left", vocabulary
    )
    assert model.table(spark).where("level = 'C'").first().coefficient == 0
    model.save(spark, str(tmp_path / "model.json"))
    reloaded = Scorecard.load(spark, str(tmp_path / "model.json"))
    assert sorted(reloaded.table(spark).collect()) == sorted(
        model.table(spark).collect()
    )
    scores_df = reloaded.score(
        make_staff(spark, {"C": (1, 0), "new": (1, 0), None: (1, 0)}), "p"
    ).select("p")
    assert_same_rows(scores_df, [(1 / (1 + math.exp(-model.intercept)),)] * 3)


def test_empty_vocabulary_fits_intercept_only_model(spark):
    df = make_staff(spark, {None: (3, 1)})
    model = Scorecard.fit(df, "left", learn_vocabulary(df, ["shift"]))
    assert_same_rows(model.score(df, "p").select("p"), [(0.25,)] * 4)


def test_vocabulary_is_ordered_by_code_point(spark, either_lookup):
    df = make_staff(spark, dict.fromkeys(["b", "𝒳", "ﬀ", "B", "", None], (1, 0)))
    expected = zip(["", "B", "b", "ﬀ", "𝒳", None], np.eye(6, 5, dtype=int).tolist())
    assert_same_rows(
        one_hot_encode(df, learn_vocabulary(df, ["shift"]), "indicators").drop("left"),
        expected,
    )


def test_high_cardinality_model_fits_saves_and_scores_with_dataframes(spark, tmp_path):
    df = spark.range(210_000).selectExpr(
        "string(id) AS rating",
        "string(id % 2) AS shift",
        "int(id % 2 + id % 5 > 3) AS left",
    )
    vocabulary = learn_vocabulary(df, ["shift", "rating"])
    assert vocabulary["shift"] == ["0", "1"] and vocabulary["rating"].count() == 210_000
    Scorecard.fit(df, "left", vocabulary).save(spark, str(tmp_path / "model.json"))
    model = Scorecard.load(spark, str(tmp_path / "model.json"))

    # At the optimum, a level's coefficient is the sum of its rows' residuals.
    coefficients_df = (
        model.table(spark)
        .where("feature = 'rating'")
        .withColumnRenamed("level", "rating")
    )
    scored_df = model.score(df, "p").join(coefficients_df, "rating")
    count, max_error = scored_df.selectExpr(
        "count(*)", "max(abs(left - p - coefficient))"
    ).first()
    assert count == 210_000 and max_error < 1e-5


def test_top_and_bottom_coefficients_break_ties_by_name(spark):
    model = Scorecard(
        9.0, {"market_band": {"<80": 0.0}, "adjustment_band": {">3": 0.0}}
    )
    ranked_df = get_top_bottom_coefficients(model.table(spark)).select(
        "side", "place", "label"
    )
    assert_same_rows(
        ranked_df,
        [
            (side, *row)
            for side in ("top", "bottom")
            for row in [(1, ">3"), (2, "Less than 80% Market Ratio")]
        ],
    )


def test_model_learns_synthetic_signal_without_label_leakage(spark):
    df = spark.range(3000).selectExpr(
        "id AS employee_id",
        "if(id % 2 = 0, '<80', '>130') AS market_band",
        "string(id % 3) AS adjustment_band",
        "string(NULL) AS potential_level",
        "string(id % 7) AS performance",
        "int((id % 2 = 0) != (pmod(hash(id), 10) = 0)) AS terminated",
    )
    cohort = Cohort(df)
    model = cohort.train()
    confusion = compute_confusion_by_split(
        cohort.scored(model).withColumn("split", cohort.split)
    ).collect()
    assert {row.split: row.employees for row in confusion} == {
        "train": 720,
        "validation": 180,
        "test": 2100,
    }
    assert min(row.accuracy for row in confusion) > 0.83

    flipped_label = when(cohort.split == "train", col("terminated")).otherwise(
        1 - col("terminated")
    )
    assert (
        Cohort(df.withColumn("terminated", flipped_label).repartition(3)).train()
        == model
    )
