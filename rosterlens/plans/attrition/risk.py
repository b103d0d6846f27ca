"""Attrition model training, employee scoring and risk ranking."""

from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rosterlens.operators.levels import learn_vocabulary
from rosterlens.operators.positions import equal_count_rank, sort_key
from rosterlens.operators.sampling import train_validation_test_split
from rosterlens.operators.scorecard import Scorecard
from rosterlens.session import run_concurrently
from rosterlens.workspace import materialize_with_count

FEATURES = ("market_band", "adjustment_band", "potential_level", "performance")
RISK_GROUPS = 5
# Ranking column -> sign applied to scores for sorting: risk_rank 0 is the highest risk, stay_rank 0 the lowest.
RANKINGS = {"risk_rank": -1, "stay_rank": 1}
RISK_RANK_ONLY = ("risk_rank",)


class Cohort:
    """The employees of one pay round, materialized once because splitting, fitting and ranking each scan them.

    Rows are unique by ``employee_id`` and contain the model's features; training also requires ``terminated``.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows, self.size = materialize_with_count(rows)

    @cached_property
    def split(self) -> Column:
        """Each employee's split assignment: 24% 'train', 6% 'validation' and 70% 'test'."""
        return train_validation_test_split(self.rows, "employee_id", self.size)

    def train(self) -> Scorecard:
        """Fit the attrition model on the training set, using the vocabulary of the full cohort."""
        vocabulary, split = run_concurrently(
            self.rows.sparkSession,
            [lambda: learn_vocabulary(self.rows, FEATURES), lambda: self.split],
        )
        return Scorecard.fit(
            self.rows.filter(split == "train"), "terminated", vocabulary
        )

    def scored(self, model: Scorecard) -> DataFrame:
        """Score the cohort, adding ``p_terminate`` and ``p_stay`` columns."""
        return model.score(self.rows, "p_terminate").withColumn(
            "p_stay", 1 - col("p_terminate")
        )

    def ranked(
        self, model: Scorecard, rankings: Sequence[str] = RISK_RANK_ONLY
    ) -> DataFrame:
        """Score the cohort and add a quintile column for each ranking, breaking ties by ``employee_id``."""
        scored = self.scored(model)
        sort_keys = [
            sort_key(col("p_terminate") * RANKINGS[name], col("employee_id"))
            for name in rankings
        ]
        rank_tasks = [
            partial(equal_count_rank, scored, key, self.size, RISK_GROUPS)
            for key in sort_keys
        ]
        return scored.withColumns(
            dict(zip(rankings, run_concurrently(scored.sparkSession, rank_tasks)))
        )


class RankedRounds(NamedTuple):
    """A model and the two pay rounds ranked with it. ``past`` also includes a ``split`` column."""

    model: Scorecard
    past: DataFrame
    current: DataFrame


def rank_rounds(
    past_df: DataFrame,
    current_df: DataFrame,
    rankings: Sequence[str] = RISK_RANK_ONLY,
) -> RankedRounds:
    """Train once on the past round, then score both rounds and rank each independently."""
    spark = past_df.sparkSession
    past, current = run_concurrently(
        spark, [partial(Cohort, past_df), partial(Cohort, current_df)]
    )
    model = past.train()
    ranked_past, ranked_current = run_concurrently(
        spark, [partial(cohort.ranked, model, rankings) for cohort in (past, current)]
    )
    return RankedRounds(
        model, ranked_past.withColumn("split", past.split), ranked_current
    )


def is_predicted_leaver() -> Column:
    """Return a boolean column that is true when the model classifies an employee as a leaver."""
    return col("p_terminate") > 0.5
