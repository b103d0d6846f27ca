"""Streaming inference on pay-round rows with a saved attrition model."""

from pyspark.sql import SparkSession

from rosterlens.operators.scorecard import Scorecard
from rosterlens.plans.attrition.risk import is_predicted_leaver
from rosterlens.plans.pay.cohort import with_current_levels
from rosterlens.streaming.runner import arrivals, append_available_to_table

PAY_ROUND_SCHEMA = (
    "row_no bigint, employee_id bigint, area string, performance string, potential int, market_ratio double, "
    "total_adjustment double, annualized_rate double, scenario_1 double, scenario_2 double, scenario_3 double"
)


def run_cohort_scoring(
    spark: SparkSession, input_dir: str, model_path: str, table: str, checkpoint: str
) -> None:
    """Append a score and a 0/1 prediction to ``table`` for each new row with a non-null employee ID.

    Each row is scored independently, so the stream is stateless.
    """
    cohort_df = with_current_levels(
        arrivals(spark, input_dir, PAY_ROUND_SCHEMA).filter("employee_id IS NOT NULL")
    )
    scored_df = Scorecard.load(spark, model_path).score(cohort_df, "p_terminate")
    output_df = scored_df.select(
        "row_no",
        "employee_id",
        "p_terminate",
        is_predicted_leaver().cast("int").alias("predicted"),
    )
    append_available_to_table(output_df, checkpoint, table)
