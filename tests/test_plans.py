"""Check the physical plan properties that the jobs rely on at scale."""

import datetime as dt
import re

import pytest

from rosterlens.operators import joins
from rosterlens.operators.cleaning import summarize_duplicate_keys
from rosterlens.operators.sampling import sample_per_class
from rosterlens.plans.attrition.risk import Cohort
from rosterlens.plans.headcount.history import add_to_history
from rosterlens.plans.headcount.snapshot import build_latest_snapshot
from rosterlens.plans.loyalty import history
from rosterlens.plans.loyalty.matching import (
    count_award_scans,
    match_cards_to_identities,
)
from rosterlens.plans.loyalty.queries import employee_award_totals
from rosterlens.plans.pay.cohort import past_cohort
from rosterlens.plans.pay.queries import talent_matrix
from rosterlens.plans.staff.queries import clean_colleagues
from rosterlens.plans.staff.records import staff
from rosterlens.sources.tables import read_table, read_tables
from tests.support import sample_folder


@pytest.fixture
def sample():
    return sample_folder("sf0.001")


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's plan, with auto-broadcast disabled to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_deduplication_and_class_sampling_apply_group_limit_before_shuffle(
    spark, sample, plan_of
):
    colleagues_df = read_table(spark, sample, "colleagues")
    for df in (
        staff(colleagues_df),
        sample_per_class(colleagues_df, "terminated", "row_no", size=3, seed=1),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan_of(df)
        )


def test_bloom_filter_drops_unique_keys_before_shuffling_full_rows(
    spark, sample, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        joins, "materialize", lambda df: plans.append(plan_of(df)) or df, raising=False
    )
    summarize_duplicate_keys(read_table(spark, sample, "colleagues"), "id_win")
    plan = "".join(plans)
    assert re.search(
        r"Exchange hashpartitioning.*hire_date.*\n.*HashAggregate.*\n.*Filter .*might_contain",
        plan,
    )
    assert "Broadcast" not in plan


def test_cleaning_shuffles_only_candidate_duplicates_without_broadcast(
    spark, sample, plan_of
):
    plan = plan_of(clean_colleagues(spark, sample))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Partial\n.*Sort .*\n.*Filter .*might_contain",
        plan,
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Broadcast" not in plan


def test_outcome_join_reuses_deduplication_shuffles(spark, sample, plan_of):
    plan = plan_of(
        past_cohort(*read_tables(spark, sample, "past_adjustments", "colleagues"))
    )
    assert plan.count("Exchange") == 2


def test_report_prunes_unused_columns(spark, sample, plan_of):
    scanned_columns = {
        frozenset(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall(
            r"struct<(.*)>", plan_of(talent_matrix(spark, sample))
        )
    }
    assert scanned_columns == {
        frozenset(["row_no", "employee_id", "performance", "potential"]),
        frozenset(["row_no", "id_win", "terminated", "termination_category"]),
    }


def test_scoring_and_ranking_avoid_shuffles_and_python_udfs(spark, sample, plan_of):
    cohort = Cohort(
        past_cohort(*read_tables(spark, sample, "past_adjustments", "colleagues"))
    )
    plan = plan_of(
        cohort.ranked(cohort.train(), ["risk_rank", "stay_rank"]).withColumn(
            "split", cohort.split
        )
    )
    assert not re.search("Exchange|Window|Sort|Python", plan)


def test_snapshot_prunes_history_partitions_and_pushes_down_week_filter(
    spark, sample, plan_of, table_name
):
    headcount_df, timekeeping_df, calendar_df = read_tables(
        spark, sample, "headcount", "timekeeping", "fiscal_calendar"
    )
    add_to_history(headcount_df, table_name("history"))
    plan = plan_of(
        build_latest_snapshot(
            spark.table(table_name("history")),
            timekeeping_df,
            calendar_df,
            dt.date(2024, 1, 27),
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*report_effective_date#\d+ = 2024-01-20", plan
    )
    assert (
        "GreaterThanOrEqual(appl_dt,2024-01-14), LessThanOrEqual(appl_dt,2024-01-20)"
        in plan
    )
    assert "partial_max" in plan and "Window" not in plan


def test_award_scan_count_uses_predicate_pushdown_and_partial_aggregation(
    spark, sample, plan_of
):
    plan = plan_of(count_award_scans(read_table(spark, sample, "scans")))
    assert "In(scan_cd, [19277,8727])" in plan and "partial_count" in plan


def test_employee_totals_do_not_reshuffle_by_transaction_after_join(
    spark, sample, plan_of, monkeypatch
):
    monkeypatch.setattr(
        history,
        "for_each_holder",
        lambda amounts, holders: amounts.join(holders, "cons_wallt_id"),
    )
    plan = plan_of(employee_award_totals(spark, sample))
    post_join_plan = plan[: plan.index("SortMergeJoin [pos_trans_id")]
    assert (
        "Window" in post_join_plan
        and "hashpartitioning(pos_trans_id" not in post_join_plan
    )


def test_skewed_many_to_many_join_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1MB",
        }
    )
    keys_df = spark.range(2_500).selectExpr(
        "id", "string(if(id < 2000, 0, id)) AS number"
    )
    cards_df = keys_df.selectExpr("string(id) AS emple_id", "number AS card_num")
    matched_df = match_cards_to_identities(
        cards_df, keys_df.toDF("cons_wallt_id", "identity_num"), ["cons_wallt_id"]
    )
    partition_ids_df = matched_df.selectExpr("spark_partition_id() AS task")
    partition_sizes = [
        count for _, count in partition_ids_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_000**2 + 500
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
