"""Score document toxicity using ordinal regression on word and stem features.

Feature values are log(1 + term frequency), so an isolated word contributes little and sustained abuse scores high. The
model is fitted on a bounded sample of labelled documents. Scoring is a single column expression with no shuffle.
"""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    exp,
    explode,
    flatten,
    greatest,
    length,
    lit,
    log1p,
    map_from_arrays,
    size,
    sqrt,
    struct,
    substring,
    transform,
    xxhash64,
)

from rosterlens.llm.columns import bind, extract_terms
from rosterlens.llm.documents import select_keyed_documents
from rosterlens.llm.ordinal import SparseMatrix, fit_cumulative_logit
from rosterlens.workspace import materialize, scratch

MAX_EXAMPLES = 20_000
MAX_FEATURES = 1_000
# Word prefixes are also features, so the model generalizes to unseen forms of an insult.
SHORTEST_STEM, LONGEST_STEM = 3, 8
# Minimum z-score: a feature's examples must exceed some grade at a rate this many standard errors above the base rate.
MIN_FEATURE_SCORE = 3.0
# Below 0.5 because training on a toxic document costs more than dropping a harmless one.
TOXICITY_THRESHOLD = 0.3


class SeverityModel(NamedTuple):
    """Ordinal model with shared feature weights, ascending grades and a threshold between adjacent grades."""

    weights: dict[str, float]
    grades: list[int]
    thresholds: list[float]


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    split_toxic: bool = False,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    penalty: float = 1.0,
) -> SeverityModel:
    """Fit a model on ``labels``, which map ``doc_id`` to an integer ``grade``: 0 is harmless, higher is more severe.

    Samples at most ``max_examples`` labelled IDs by hash and selects at most ``max_features`` features. Weights are
    non-negative, so padding a toxic text with harmless words cannot lower its score. For binary labels,
    ``split_toxic`` raises the higher-scoring half of the toxic examples by one grade and refits.

    Labels with a null ID or grade are ignored, and the highest grade is used if an ID has several. Examples are
    deduplicated by text and grade. With no examples, the model assigns grade 0 to every document.
    """
    with scratch(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, max_examples))
        features = _select_features(examples, max_features)
        rows = sorted(
            examples.select(
                "text_key",
                "grade",
                _feature_values(col("words"), features).alias("values"),
            ).collect()
        )
    if not rows:
        return SeverityModel({}, [0], [])

    matrix = _build_design_matrix(rows, features)
    grades = np.array([row["grade"] for row in rows])
    if split_toxic and grades.max() > 0:
        weights, _ = fit_cumulative_logit(
            matrix, np.unique(grades, return_inverse=True)[1], penalty
        )
        scores = np.bincount(
            matrix.examples, weights[matrix.features] * matrix.values, len(grades)
        )
        grades += (grades > 0) & (scores > np.median(scores[grades > 0]))
    unique_grades, levels = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_cumulative_logit(matrix, levels, penalty)
    positive_weights = {
        feature: weight
        for feature, weight in zip(features, weights.tolist())
        if weight > 0
    }
    return SeverityModel(positive_weights, unique_grades.tolist(), thresholds.tolist())


def score_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``toxic_probability`` and a ``toxic`` flag for each row.

    ``toxic_probability`` is P(grade > 0), and ``toxic`` is true if it exceeds ``cutoff``. Every row is scored on its
    text alone, including duplicates and rows with a null ID. Null or empty text gets the lowest possible score, and
    long text is not truncated. Other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", _linear_score(model).alias("score"))
    score = col("score")
    expected = lit(float(model.grades[0]))
    for lower, higher, threshold in zip(
        model.grades, model.grades[1:], model.thresholds
    ):
        expected += (higher - lower) * _probability_above(score, threshold)
    probability = _toxic_probability(score, model)
    predictions = {
        "expected_severity": expected,
        "toxic_probability": probability,
        "toxic": probability > cutoff,
    }
    return scored.withColumns(predictions).drop("score")


def drop_toxic(
    docs: DataFrame, model: SeverityModel, cutoff: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`score_severity` flags as toxic."""
    return docs.filter(_toxic_probability(_linear_score(model), model) <= cutoff)


def _extract_features(words: Column) -> Column:
    """Return each word followed by its stems (prefixes marked with a trailing '*')."""

    def with_stems(word: Column) -> Column:
        max_stems = greatest(length(word) - SHORTEST_STEM, lit(0))
        lengths = F.slice(
            lit(list(range(SHORTEST_STEM, LONGEST_STEM + 1))), 1, max_stems
        )
        return concat(
            array(word),
            transform(lengths, lambda n: concat(substring(word, 1, n), lit("*"))),
        )

    return flatten(transform(words, with_stems))


def _feature_values(words: Column, vocabulary: Collection[str]) -> Column:
    """Return a (``feature``, ``value``) struct for each vocabulary feature found in ``words``."""

    def compute_log_counts(matches: Column) -> Column:
        def build_entry(feature: Column) -> Column:
            occurrences = size(matches) - size(array_remove(matches, feature))
            return struct(feature.alias("feature"), log1p(occurrences).alias("value"))

        return transform(array_distinct(matches), build_entry)

    prefixes = sorted({feature[:SHORTEST_STEM] for feature in vocabulary})
    candidates = F.filter(
        words, lambda word: substring(word, 1, SHORTEST_STEM).isin(prefixes)
    )
    return bind(
        F.filter(
            _extract_features(candidates),
            lambda feature: feature.isin(list(vocabulary)),
        ),
        compute_log_counts,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    max_grades = (
        labels.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sampled = max_grades.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = (
        select_keyed_documents(docs)
        .join(broadcast(sampled), "doc_id")
        .select("text_key", "text", "grade")
        .distinct()
    )
    return texts.select("text_key", "grade", extract_terms(col("text")).alias("words"))


def _select_features(examples: DataFrame, max_features: int) -> list[str]:
    """Select the features most strongly associated with high grades, ordered by descending z-score."""
    counts = sorted(examples.groupBy("grade").count().collect())
    base_rates = 1 - np.cumsum([count for _, count in counts])[:-1] / sum(
        count for _, count in counts
    )
    z_score = lit(0.0)
    for (grade, _), base_rate in zip(counts, base_rates.tolist()):
        excess_rate = avg((col("grade") > grade).cast("int")) - base_rate
        z_score = greatest(
            z_score, excess_rate * sqrt(F.count("*") / (base_rate * (1 - base_rate)))
        )
    ranked = (
        examples.select(
            "grade",
            explode(array_distinct(_extract_features(array_distinct("words")))).alias(
                "feature"
            ),
        )
        .groupBy("feature")
        .agg(z_score.alias("evidence"), F.count("*").alias("examples"))
        .filter((col("evidence") >= MIN_FEATURE_SCORE) & (col("examples") > 1))
        .orderBy(desc("evidence"), "feature")
    )
    return [row["feature"] for row in ranked.take(max_features)]


def _build_design_matrix(examples: list[Row], features: list[str]) -> SparseMatrix:
    feature_ids = {feature: i for i, feature in enumerate(features)}
    entries = [
        (feature_ids[feature], i, value)
        for i, row in enumerate(examples)
        for feature, value in row["values"]
    ]
    columns = np.array(sorted(entries)).reshape(-1, 3).T
    return SparseMatrix(columns[0].astype(int), columns[1].astype(int), columns[2])


def _linear_score(model: SeverityModel) -> Column:
    if not model.weights:
        return lit(0.0)
    weights = map_from_arrays(
        lit(list(model.weights)), lit(list(model.weights.values()))
    )
    values = _feature_values(extract_terms(coalesce("text", lit(""))), model.weights)
    return aggregate(
        values,
        lit(0.0),
        lambda score, entry: score + weights[entry["feature"]] * entry["value"],
    )


def _probability_above(score: Column, threshold: float) -> Column:
    return 1 / (1 + exp(threshold - score))


def _toxic_probability(score: Column, model: SeverityModel) -> Column:
    n_harmless_grades = sum(grade <= 0 for grade in model.grades)
    if n_harmless_grades in (0, len(model.grades)):
        return lit(0.0 if n_harmless_grades else 1.0)
    return _probability_above(score, model.thresholds[n_harmless_grades - 1])
