import random

import numpy as np
import pytest

from rosterlens.llm.ordinal import SparseMatrix, fit_cumulative_logit
from rosterlens.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity,
    score_severity,
)
from rosterlens.sources.tables import create_local_df, read_tables
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, sample_folder


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, grade int")


def test_fit_recovers_weights_and_thresholds_from_simulated_grades():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 1.0, 0.0, 3.0])
    thresholds = np.array([1.0, 2.5, 4.0])
    features = rng.choice([0, 0, 0, 0.5, 1.5], (40_000, 4))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_logit(
        SparseMatrix(*features.T.nonzero(), features.T[features.T > 0]), levels, 0.01
    )
    assert fitted[0] == pytest.approx(weights, abs=0.08) and fitted[1] == pytest.approx(
        thresholds, abs=0.08
    )


def test_expected_severity_matches_four_grades_on_held_out_texts(spark):
    # The insults are synthetic; the held-out texts use the same stems with a different suffix.
    rng = random.Random(1)
    insults = ["", "grumb", "snarf", "blorg"]
    rows = [
        (i, f"{generate_text(rng, 30)} {insults[i % 4]}{'er' if i < 400 else 'ish'}")
        for i in range(480)
    ]
    model = fit_severity(
        documents(spark, rows),
        labels(spark, [(i, i % 4) for i in range(400)]),
        max_examples=300,
    )
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    for row in score_severity(documents(spark, rows[400:]), model).collect():
        assert round(row.expected_severity) == row.doc_id % 4 and row.toxic == (
            row.doc_id % 4 > 0
        )


def test_held_out_accuracy_on_sample_data(spark):
    docs_df, labels_df = read_tables(
        spark, sample_folder("sf0.1"), "documents", "labels"
    )
    labels_df = labels_df.selectExpr("doc_id", "toxic AS grade")
    model = fit_severity(docs_df, labels_df.filter("doc_id % 4 > 0"), split_toxic=True)
    held_out_df = labels_df.filter("doc_id % 4 = 0")
    rows = (
        score_severity(docs_df.join(held_out_df, "doc_id"), model)
        .join(held_out_df, "doc_id")
        .collect()
    )
    assert model.grades == [0, 1, 2]
    # Recall is limited because 4% of these toxic documents are so garbled that no abusive word remains.
    assert np.mean([row.toxic for row in rows if row.grade]) >= 0.94
    assert np.mean([row.toxic for row in rows if not row.grade]) <= 0.01


def test_edge_case_rows_are_scored_and_filtered_independently(spark):
    rows = [
        *generate_edge_case_rows(),
        (None, "GRUMB!", None),
        (1, "grumb " * 50_000, None),
    ]
    docs_df = documents(spark, rows)
    model = SeverityModel({"grumb": 3.0, "gru*": 1.0}, [0, 2], [np.log(4).item()])
    probabilities = [0.2] * (len(rows) - 2) + [0.8, 1.0]
    expected = [
        (row[0], 2 * prob, prob, prob > 0.3) for row, prob in zip(rows, probabilities)
    ]
    assert_same_rows(score_severity(docs_df, model), expected)
    assert_same_rows(drop_toxic(docs_df, model), documents(spark, rows[:-2]).collect())
    assert score_severity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "known, kept",
    [([], 2), ([(1, 0), (2, None), (None, 1), (9, 1)], 2), ([(1, 0), (1, 1)], 0)],
)
def test_predicts_the_only_labeled_grade_or_zero_without_labels(spark, known, kept):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    assert (
        drop_toxic(
            docs_df, fit_severity(docs_df, labels(spark, known), split_toxic=True)
        ).count()
        == kept
    )
