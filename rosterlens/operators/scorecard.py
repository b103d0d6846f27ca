"""Logistic regression over categorical features of any cardinality, with one coefficient per level."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from rosterlens.functions.numbers import probability
from rosterlens.operators.levels import Vocabulary, vocabulary_sizes, map_levels
from rosterlens.operators.logistic import fit_logistic, with_odds
from rosterlens.sources import storage
from rosterlens.sources.folders import publish_parquet
from rosterlens.sources.tables import create_local_df
from rosterlens.workspace import materialize

INTERCEPT = "intercept"


@dataclass(frozen=True)
class Scorecard:
    """A model whose log-odds are an intercept plus, for each feature, the coefficient of the row's level.

    A feature's coefficients are a dict, or a DataFrame of ``level`` and ``value`` if its vocabulary is a DataFrame.
    Scoring only performs lookups, so it also works on streaming DataFrames.
    """

    intercept: float
    coefficients: dict[str, dict[str, float] | DataFrame]

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, vocabulary: Vocabulary
    ) -> "Scorecard":
        """Fit the model with every level one-hot encoded. Levels absent from the training data get coefficient 0."""
        model = fit_logistic(train_df, label_col, vocabulary=vocabulary)
        coefficients = {}
        values_by_feature = np.split(
            model.coefficients, np.cumsum(vocabulary_sizes(vocabulary))
        )
        for (name, levels), values in zip(vocabulary.items(), values_by_feature):
            if isinstance(levels, DataFrame):
                indexed_values = pa.table(
                    {"place": np.arange(len(values)), "value": values}
                )
                values_df = train_df.sparkSession.createDataFrame(indexed_values)
                coefficients[name] = materialize(
                    levels.toDF("level", "place").join(values_df, "place").drop("place")
                )
            else:
                coefficients[name] = dict(zip(levels, values.tolist()))
        return cls(model.intercept, coefficients)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability. Null and unseen levels add 0 to the log-odds, so it is never null."""
        mapped_df, terms = map_levels(df, self.coefficients, "double")
        log_odds = sum(
            (coalesce(term, lit(0.0)) for term in terms), lit(self.intercept)
        )
        return mapped_df.select(*df.columns, probability(log_odds).alias(output_col))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient, odds and probability for each feature level and for the intercept."""
        local_coefficients = {
            name: levels
            for name, levels in self.coefficients.items()
            if isinstance(levels, dict)
        }
        rows = [
            (name, *entry)
            for name, levels in local_coefficients.items()
            for entry in levels.items()
        ]
        rows.append((INTERCEPT, INTERCEPT, self.intercept))
        coefficients_df = create_local_df(
            spark, rows, "feature string, level string, coefficient double"
        )
        for name in self.coefficients.keys() - local_coefficients.keys():
            coefficients_df = coefficients_df.union(
                self.coefficients[name].select(lit(name), "level", "value")
            )
        return with_odds(coefficients_df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly as JSON, with any coefficient DataFrames written alongside it as Parquet."""
        path = storage.qualify_path(spark, path)
        coefficients = dict(self.coefficients)
        for name, levels in self.coefficients.items():
            if isinstance(levels, DataFrame):
                publish_parquet(levels, _feature_table_path(path, name))
                coefficients[name] = None
        model = {"intercept": self.intercept, "coefficients": coefficients}
        storage.write_bytes(path, json.dumps(model, indent=2).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a saved model."""
        with storage.open_file(storage.qualify_path(spark, path)) as stream:
            model = json.loads(stream.read())
        coefficients = {
            name: (
                spark.read.parquet(_feature_table_path(path, name))
                if levels is None
                else levels
            )
            for name, levels in model["coefficients"].items()
        }
        return cls(model["intercept"], coefficients)


def _feature_table_path(path: str, feature: str) -> str:
    return f"{path.removesuffix('.json')}_{feature}"
