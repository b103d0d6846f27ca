"""Query entry points for the attrition study and its individual steps, reading from a data directory.

Each query that needs the model retrains it, and queries that publish files write to a new workspace.
To build several reports from one model, use ``study.run_study`` or ``risk.rank_rounds``.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from rosterlens.operators.levels import learn_vocabulary, one_hot_encode
from rosterlens.operators.reshaping import union_tables
from rosterlens.operators.scorecard import Scorecard
from rosterlens.operators.sketches import approx_rank
from rosterlens.plans.attrition import diagnostics, ranks, scenarios, study
from rosterlens.plans.attrition.risk import (
    FEATURES,
    RANKINGS,
    RISK_GROUPS,
    Cohort,
    RankedRounds,
    rank_rounds,
)
from rosterlens.plans.pay.cohort import (
    PAST_ROUND_START,
    TALENT_FLAGS,
    current_cohort,
    past_cohort,
)
from rosterlens.plans.pay.reports import (
    summarize_by_talent_segment,
    build_talent_matrix,
)
from rosterlens.sources.tables import read_table, read_tables
from rosterlens.sources.workbooks import write_workbooks
from rosterlens.workspace import Workspace, materialize


def attrition_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and list its twelve published outputs with their row counts."""
    return study.run_study(
        *read_tables(spark, data_dir, *study.REQUIRED_COLUMNS), _output_dir(spark)
    )


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the past cohort deterministically into exactly 24% training, 6% validation and 70% test sets."""
    cohort = Cohort(_load_past_cohort(spark, data_dir).select("employee_id"))
    return cohort.rows.withColumn("split", cohort.split)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the features of both pay rounds as arrays, using the past round's vocabulary."""
    past = materialize(_load_past_cohort(spark, data_dir))
    cohorts = union_tables(
        {"past": past, "current": _load_current_cohort(spark, data_dir)}, "cohort"
    )
    encoded = one_hot_encode(cohorts, learn_vocabulary(past, FEATURES), "indicators")
    return encoded.select("cohort", "employee_id", "indicators")


def attrition_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, and report each level's coefficient, odds and probability."""
    return _save_and_reload_model(
        Cohort(_load_past_cohort(spark, data_dir)).train(), spark, _output_dir(spark)
    ).table(spark)


def model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's accuracy and confusion matrix on the training, validation and test sets."""
    cohort = Cohort(_load_past_cohort(spark, data_dir))
    return diagnostics.compute_confusion_by_split(
        cohort.scored(cohort.train()).withColumn("split", cohort.split)
    )


def top_bottom_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature levels with the three highest and three lowest attrition coefficients."""
    return diagnostics.get_top_bottom_coefficients(
        Cohort(_load_past_cohort(spark, data_dir)).train().table(spark)
    )


def attrition_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then score and rank the past round and publish it as CSV."""
    cohort = Cohort(_load_past_cohort(spark, data_dir))
    output_dir = _output_dir(spark)
    ranked = cohort.ranked(
        _save_and_reload_model(cohort.train(), spark, output_dir), list(RANKINGS)
    )
    return study.publish(
        "attrition_risk", ranks.select_past_scores(ranked), output_dir
    ).rows


def score_new_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current round with the past round's saved model, rank it and publish it as CSV."""
    output_dir = _output_dir(spark)
    model = _save_and_reload_model(
        Cohort(_load_past_cohort(spark, data_dir)).train(), spark, output_dir
    )
    ranked = Cohort(_load_current_cohort(spark, data_dir)).ranked(model, list(RANKINGS))
    return study.publish(
        "score_new_cohort", ranks.select_current_scores(ranked), output_dir
    ).rows


def approx_risk_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the past cohort to approximate risk quintiles, using quantile sketches to avoid a sort."""
    scored = _score_past_cohort(spark, data_dir).select("employee_id", "p_terminate")
    return scored.withColumn(
        "approx_rank", approx_rank(scored, "p_terminate", "employee_id", RISK_GROUPS)
    )


def ranked_past_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the past round's employees with their rank and whether they received an adjustment."""
    return _publish_output(
        "ranked_past_roster",
        ranks.build_past_roster(
            _rank_past_cohort(spark, data_dir, "received_adjustment")
        ),
    )


def ranked_current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current round's source rows with each employee's rank appended."""
    current = Cohort(_load_current_cohort(spark, data_dir)).ranked(
        Cohort(_load_past_cohort(spark, data_dir)).train()
    )
    roster = ranks.build_current_roster(
        read_table(spark, data_dir, "current_adjustments"), current
    )
    return _publish_output("ranked_current_roster", roster)


def rank_adjustment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the past round's raises by rank, outcome and whether an adjustment was received."""
    past = _rank_past_cohort(
        spark, data_dir, "received_adjustment", "annualized_rate", "final_salary"
    )
    return _publish_output(
        "rank_adjustment_report", ranks.summarize_raises_by_rank(past)
    )


def rank_outcomes(
    spark: SparkSession, data_dir: str, since: dt.date = PAST_ROUND_START
) -> DataFrame:
    """Publish leaver and non-leaver counts by rank for both rounds, to validate ranks against actual outcomes."""
    _, past, current = rank_rounds(
        _load_past_cohort(spark, data_dir), _load_current_cohort(spark, data_dir)
    )
    return _publish_output(
        "rank_outcomes",
        ranks.count_outcomes_by_rank(
            past, current, read_table(spark, data_dir, "colleagues"), since
        ),
    )


def rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and score range of each risk group, for both rounds and both ranking directions."""
    _, past, current = rank_rounds(
        _load_past_cohort(spark, data_dir),
        _load_current_cohort(spark, data_dir),
        list(RANKINGS),
    )
    return ranks.summarize_risk_groups(past, current)


def rank_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize employee migration between risk groups from the past round to the current one."""
    _, past, current = rank_rounds(
        _load_past_cohort(spark, data_dir), _load_current_cohort(spark, data_dir)
    )
    return ranks.summarize_rank_migration(past, current)


def subsidiary_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current scores and actual outcomes of a subsidiary's employees."""
    model = Cohort(_load_past_cohort(spark, data_dir)).train()
    scored = model.score(_load_current_cohort(spark, data_dir), "p_terminate")
    roster, colleagues = read_tables(spark, data_dir, "subsidiary_roster", "colleagues")
    return _publish_output(
        "subsidiary_backtest", ranks.backtest(roster, scored, colleagues)
    )


def scenario_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish employee counts by area, rank and proposed raise band, with one workbook per scenario."""
    _, past, current = _rank_rounds_with_pay(spark, data_dir)
    return _publish_output(
        "scenario_bands", scenarios.count_by_raise_band(past, current)
    )


def scenario_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean raise under each of the three pay scenarios, by business area and rank."""
    _, past, current = _rank_rounds_with_pay(spark, data_dir)
    return scenarios.summarize_costs(past, current)


def area_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current pay and risk by area and rank, compared with the area's past baseline."""
    _, past, current = _rank_rounds_with_pay(spark, data_dir)
    return _publish_output(
        "area_risk_profile", scenarios.build_area_risk_profile(past, current)
    )


def active_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write active employees' scores to workbooks; return mean risk, talent-flag shares and mean raise by segment."""
    active = _score_active_employees(
        spark, data_dir, "potential", "adjustment_pct", *TALENT_FLAGS
    )
    scores = active.select("employee_id", "performance", "potential", "p_terminate")
    output_path = f"{_output_dir(spark)}/active_scores"
    write_workbooks(
        scores, output_path, order=["employee_id"], rows_per_sheet=study.ROSTER_ROWS
    )
    return summarize_by_talent_segment(active, avg("p_terminate").alias("mean_risk"))


def active_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean risk of active employees by potential and performance rating."""
    return build_talent_matrix(
        _score_active_employees(spark, data_dir, "potential"), "p_terminate"
    )


def score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active employees' scores with their positions in descending score order."""
    return diagnostics.build_score_curve(_score_active_employees(spark, data_dir))


def probability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees in five 20-percentage-point bands of predicted attrition probability."""
    return diagnostics.count_by_probability_band(
        _score_active_employees(spark, data_dir)
    )


def _load_past_cohort(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the past cohort, selecting only the training columns and ``extra_columns``."""
    cohort = past_cohort(
        *read_tables(spark, data_dir, "past_adjustments", "colleagues")
    )
    return cohort.select("employee_id", "terminated", *FEATURES, *extra_columns)


def _load_current_cohort(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return current_cohort(read_table(spark, data_dir, "current_adjustments")).select(
        "employee_id", *FEATURES, *extra_columns
    )


def _score_past_cohort(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    cohort = Cohort(_load_past_cohort(spark, data_dir, *extra_columns))
    return cohort.scored(cohort.train())


def _rank_past_cohort(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    cohort = Cohort(_load_past_cohort(spark, data_dir, *extra_columns))
    return cohort.ranked(cohort.train())


def _score_active_employees(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return _score_past_cohort(spark, data_dir, *extra_columns).filter("terminated = 0")


def _rank_rounds_with_pay(spark: SparkSession, data_dir: str) -> RankedRounds:
    return rank_rounds(
        _load_past_cohort(
            spark, data_dir, "area", "annualized_rate", "final_adjustment"
        ),
        _load_current_cohort(
            spark, data_dir, "area", "annualized_rate", *scenarios.SCENARIOS
        ),
    )


def _output_dir(spark: SparkSession) -> str:
    return Workspace(spark, "attrition").path("study")


def _save_and_reload_model(
    model: Scorecard, spark: SparkSession, output_dir: str
) -> Scorecard:
    """Save and reload the model so that downstream results match the persisted file."""
    path = f"{output_dir}/{study.MODEL_FILE}"
    model.save(spark, path)
    return Scorecard.load(spark, path)


def _publish_output(name: str, df: DataFrame) -> DataFrame:
    return study.publish(name, df, _output_dir(df.sparkSession)).rows
