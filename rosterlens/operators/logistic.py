"""Logistic regression with a unit L2 (ridge) penalty, fitted on distinct input patterns weighted by row count.

The objective is the summed log loss plus half the sum of squared coefficients; the intercept is not
penalised and inputs are not scaled. Identical rows contribute identical terms, so a single
aggregation replaces the per-iteration scan that a row-wise fit would need.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    exp,
    from_json,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from rosterlens.functions.numbers import probability
from rosterlens.operators.levels import Vocabulary, vocabulary_sizes, with_level_indices
from rosterlens.workspace import materialize

# Maximum numbers of patterns and coefficients for fitting on the driver. Larger problems use Spark ML.
DIRECT_PATTERNS = 100_000
DIRECT_COEFFICIENTS = 2_500
MAX_NEWTON_STEPS = 100
CONVERGENCE_TOLERANCE = 1e-10


class LogisticFit(NamedTuple):
    """Fitted model parameters and the number of training rows."""

    intercept: float
    coefficients: np.ndarray
    training_rows: int


def fit_logistic(
    rows: DataFrame,
    outcome: str,
    numeric: Sequence[str] = (),
    vocabulary: Vocabulary | None = None,
) -> LogisticFit:
    """Fit a 0/1 ``outcome`` on non-null ``numeric`` columns, followed by the one-hot encoded ``vocabulary`` features.

    Null or unknown levels encode as all zeros. Raises ``ValueError`` unless both classes are present.
    """
    vocabulary = vocabulary or {}
    patterns = rows.groupBy(*numeric, *vocabulary, col(outcome).alias("_label")).agg(
        count("*").alias("_rows")
    )
    if len(numeric) + sum(vocabulary_sizes(vocabulary)) <= DIRECT_COEFFICIENTS:
        local_patterns = patterns.take(DIRECT_PATTERNS + 1)
        if len(local_patterns) <= DIRECT_PATTERNS:
            # Sorting makes the summation order deterministic, so the same data gives bit-identical coefficients.
            return _fit_on_driver(sorted(local_patterns, key=str), numeric, vocabulary)
    return _fit_distributed(materialize(patterns), numeric, vocabulary)


def with_odds(coefficients: DataFrame) -> DataFrame:
    """Add ``odds`` and ``probability`` columns derived from the log-odds in ``coefficient``."""
    return coefficients.withColumns(
        {"odds": exp("coefficient"), "probability": probability(col("coefficient"))}
    )


def _require_both_outcomes(outcomes: set) -> None:
    if outcomes != {0, 1}:
        raise ValueError(
            f"training needs both outcomes, 0 and 1, but found {sorted(outcomes, key=str)}"
        )


def _fit_distributed(
    patterns: DataFrame, numeric: Sequence[str], vocabulary: Vocabulary
) -> LogisticFit:
    class_counts = dict(patterns.groupBy("_label").sum("_rows").collect())
    _require_both_outcomes(set(class_counts))
    training_rows = sum(class_counts.values())
    indexed_df, index_cols = with_level_indices(patterns, vocabulary)
    *offsets, size = accumulate(vocabulary_sizes(vocabulary), initial=len(numeric))
    indices = [
        *map(lit, range(len(numeric))),
        *(col(name) + offset for name, offset in zip(index_cols, offsets)),
    ]
    values = [*numeric, *(when(isnotnull(name), 1.0) for name in index_cols)]
    train_df = materialize(
        indexed_df.select(
            "_label", "_rows", _sparse_vector(size, indices, values).alias("features")
        )
    )
    # Spark ML minimises the mean loss, so the penalty is divided by the number of rows.
    estimator = LogisticRegression(
        labelCol="_label",
        weightCol="_rows",
        regParam=1 / training_rows,
        standardization=False,
        tol=1e-14,
        maxIter=1000,
    )
    model = estimator.fit(train_df)
    return LogisticFit(model.intercept, model.coefficients.toArray(), training_rows)


def _sparse_vector(
    size: int, indices: Sequence[Column], values: Sequence[Column | str]
) -> Column:
    """Build a Spark ML sparse vector from the non-null entries.

    This round-trips through JSON because only a parser can produce a ``VectorUDT`` in a column expression.
    """
    index_array, value_array = (
        array_compact(array(*cols)) for cols in (indices, values)
    )
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": index_array,
        "values": value_array,
    }
    vector = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(
        to_json(struct(vector.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


def _collect_levels(levels: Sequence[str] | DataFrame) -> Sequence[str]:
    return (
        sorted(row["level"] for row in levels.collect())
        if isinstance(levels, DataFrame)
        else levels
    )


def _fit_on_driver(
    patterns: Sequence[Row], numeric: Sequence[str], vocabulary: Vocabulary
) -> LogisticFit:
    _require_both_outcomes({pattern["_label"] for pattern in patterns})
    terms = [
        (name, level)
        for name, levels in vocabulary.items()
        for level in _collect_levels(levels)
    ]
    term_to_index = {
        term: index for index, term in enumerate(terms, start=1 + len(numeric))
    }
    indices, values = [], []
    for pattern in patterns:
        # An unknown level maps to the intercept's index with a value of 0, so it has no effect.
        level_indices = [
            term_to_index.get((name, pattern[name]), 0) for name in vocabulary
        ]
        indices.append([*range(1 + len(numeric)), *level_indices])
        values.append(
            [1, *pattern[: len(numeric)], *(index > 0 for index in level_indices)]
        )
    labels, counts = (
        np.array([pattern[name] for pattern in patterns])
        for name in ("_label", "_rows")
    )
    weights = _solve_newton(
        np.array(indices),
        np.array(values, float),
        labels,
        counts,
        size=1 + len(numeric) + len(terms),
    )
    return LogisticFit(float(weights[0]), weights[1:], int(counts.sum()))


def _solve_newton(
    indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    size: int,
) -> np.ndarray:
    """Solve for the model weights, given each pattern as sparse feature ``indices`` and ``values``.

    Uses damped Newton steps because full one-hot encoding is too ill-conditioned for first-order methods.
    """
    ridge = np.r_[0.0, np.ones(size - 1)]
    pair_indices = (indices[:, :, None] * size + indices[:, None, :]).ravel()
    pair_values = values[:, :, None] * values[:, None, :]

    def margins(weights: np.ndarray) -> np.ndarray:
        return (weights[indices] * values).sum(axis=1)

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * margins(weights))
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(size)
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -margins(weights)))
        errors = counts * (probabilities - labels)
        variances = counts * probabilities * (1 - probabilities)
        gradient = (
            np.bincount(indices.ravel(), (values * errors[:, None]).ravel(), size)
            + ridge * weights
        )
        hessian = np.bincount(
            pair_indices, (pair_values * variances[:, None, None]).ravel(), size * size
        )
        step = np.linalg.solve(hessian.reshape(size, size) + np.diag(ridge), gradient)
        while loss(weights - step) > loss(weights) * (1 + 1e-12):
            step /= 2
        weights -= step
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            break
    return weights
