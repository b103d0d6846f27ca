"""Scenario analysis of proposed raises by business area and risk rank.

``past`` and ``current`` are ranked cohorts, with one row per employee.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, expr

from rosterlens.functions.bands import Bands
from rosterlens.functions.numbers import percent
from rosterlens.operators.positions import number_rows
from rosterlens.operators.reshaping import count_all_combinations, to_long
from rosterlens.plans.attrition.risk import RISK_GROUPS
from rosterlens.workspace import materialize

SCENARIOS = ("scenario_1", "scenario_2", "scenario_3")
# Raise bands in percent; anything up to 0.1% is treated as no raise.
RAISE_BANDS = Bands((-100, 0.1, 3, 8, 1000), (">=0", ">0 and <=3", ">3 and <=8", ">8"))


def _join_rounds(past: DataFrame, current: DataFrame) -> DataFrame:
    """Inner-join current rows with a non-null area to each employee's past adjustment, pay and rank."""
    past_metrics = past.selectExpr(
        "employee_id",
        "final_adjustment",
        "annualized_rate AS past_rate",
        "risk_rank AS past_rank",
    )
    return current.filter("area IS NOT NULL").join(past_metrics, "employee_id")


def count_by_raise_band(past: DataFrame, current: DataFrame) -> DataFrame:
    """Count employees by scenario, current area, rank and raise band, including zero-count combinations.

    The 'past' scenario is the adjustment actually awarded, and uses the past round's pay and rank.
    """
    raise_pcts = {"past": percent("final_adjustment", "past_rate")}
    raise_pcts |= {name: percent(name, "annualized_rate") for name in SCENARIOS}
    scenario_raises = to_long(
        _join_rounds(past, current),
        raise_pcts,
        ("scenario", "raise_pct"),
        "double",
        ["area", "past_rank", "risk_rank"],
    ).withColumns(
        {
            "risk_rank": expr("if(scenario = 'past', past_rank, risk_rank)"),
            "band": RAISE_BANDS.label(col("raise_pct")),
        }
    )
    domains = {
        "scenario": list(raise_pcts),
        "risk_rank": range(RISK_GROUPS),
        "band": RAISE_BANDS.labels,
    }
    return count_all_combinations(
        scenario_raises, ["area"], domains, "employees"
    ).select("scenario", "area", "risk_rank", "band", "employees")


def summarize_costs(past: DataFrame, current: DataFrame) -> DataFrame:
    """Average each scenario's percentage raise, current pay and past adjustment by current area and rank."""
    return (
        _join_rounds(past, current)
        .groupBy("area", "risk_rank")
        .agg(
            count("*").alias("employees"),
            *(
                avg(percent(name, "annualized_rate")).alias(f"mean_{name}_pct")
                for name in SCENARIOS
            ),
            avg("annualized_rate").alias("mean_pay"),
            avg("final_adjustment").alias("mean_past_adjustment"),
        )
    )


def build_area_risk_profile(past: DataFrame, current: DataFrame) -> DataFrame:
    """Compare current risk and pay by area and rank with the area's past baseline, for areas with past attrition.

    ``pay_gap_pct`` is relative to current pay. ``place`` orders by ``mean_risk``, then ``pay_gap_pct``, both descending.
    """
    baseline = past.groupBy("area").agg(
        avg("terminated").alias("past_attrition_rate"),
        avg("p_terminate").alias("past_mean_risk"),
        avg("annualized_rate").alias("past_mean_pay"),
        avg("final_adjustment").alias("past_mean_adjustment"),
    )
    profile = (
        current.groupBy("area", "risk_rank")
        .agg(
            count("*").alias("employees"),
            avg("p_terminate").alias("mean_risk"),
            avg("annualized_rate").alias("mean_pay"),
        )
        .join(baseline.filter("past_attrition_rate > 0"), "area")
        .withColumn("pay_gap", expr("mean_pay - past_mean_pay"))
        .withColumn("pay_gap_pct", percent("pay_gap", "mean_pay"))
    )
    # Materialize before sorting, since floating-point means can differ in the last digit when recomputed.
    sort_order = [desc("mean_risk"), desc("pay_gap_pct"), "area", "risk_rank"]
    return number_rows(materialize(profile), "place", sort_order).withColumn(
        "place", col("place").cast("int")
    )
