"""Result comparison helpers and a reference logistic regression for validating the model."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlens.plans.attrition.sql import NESTED_SPLIT_SQL
from rosterlens.plans.pay.sql import ATTRITION_COHORT_SQL

TABLES = (
    "colleagues",
    "past_adjustments",
    "current_adjustments",
    "subsidiary_roster",
    "headcount",
    "cost_centers",
    "landing_files",
    "timekeeping",
    "fiscal_calendar",
    "baskets",
    "scans",
    "identities",
    "employee_cards",
)
DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample data: sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB with views over the tables in ``data_dir`` and an independently fitted ``attrition_model``."""
    db = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        db.read_parquet(str(path / "*.parquet" if path.is_dir() else path)).create_view(
            table
        )
    db.from_arrow(_fit_attrition_model(db)).create("attrition_model")
    return db


def fit_ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the intercept and coefficients by row-level IRLS, checking the gradient for convergence."""
    design = np.column_stack([np.ones(len(labels)), features]).astype(float)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        variance = probabilities * (1 - probabilities)
        weighted_response = variance * (design @ weights) + labels - probabilities
        weights = np.linalg.solve(
            design.T @ (design * variance[:, None]) + penalty,
            design.T @ weighted_response,
        )
    gradient = (
        design.T @ (1 / (1 + np.exp(-design @ weights)) - labels) + penalty @ weights
    )
    assert np.abs(gradient).max() < 1e-6
    return weights


def _fit_attrition_model(db: duckdb.DuckDBPyConnection) -> pa.Table:
    cohort = db.sql(
        f"SELECT * FROM ({ATTRITION_COHORT_SQL}) JOIN ({NESTED_SPLIT_SQL}) USING (employee_id)"
    ).df()
    features = ("market_band", "adjustment_band", "potential_level", "performance")
    terms = [
        (feature, level)
        for feature in features
        for level in sorted(cohort[feature].dropna().unique())
    ]
    train_df = cohort[cohort.split == "train"]
    one_hot_features = np.column_stack(
        [train_df[feature] == level for feature, level in terms]
    )
    feature_names, levels = zip(("intercept", "intercept"), *terms)
    return pa.table(
        {
            "feature": feature_names,
            "level": levels,
            "coefficient": fit_ridge_logistic(
                one_hot_features, train_df.terminated.values
            ),
        }
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding error."""
    actual = sorted(
        map(tuple, collect_rows(actual) if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, db: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = db.sql(sql)
    expected_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
