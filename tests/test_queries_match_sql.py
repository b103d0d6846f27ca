"""Compare every query expressible in SQL with its reference SQL, on the sample and edge-case datasets."""

import pytest

from rosterlens.plans.attrition import queries as attrition
from rosterlens.plans.attrition import sql as attrition_sql
from rosterlens.plans.factors import queries as factors
from rosterlens.plans.factors import sql as factors_sql
from rosterlens.plans.headcount import queries as headcount
from rosterlens.plans.headcount import sql as headcount_sql
from rosterlens.plans.loyalty import queries as loyalty
from rosterlens.plans.loyalty import sql as loyalty_sql
from rosterlens.plans.pay import queries as pay
from rosterlens.plans.pay import sql as pay_sql
from rosterlens.plans.quality import queries as quality
from rosterlens.plans.quality import sql as quality_sql
from rosterlens.plans.staff import queries as staff
from rosterlens.plans.staff import sql as staff_sql
from rosterlens.streaming import queries as streaming
from rosterlens.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    headcount.weekly_headcount: headcount_sql.WEEKLY_HEADCOUNT_SQL,
    headcount.headcount_backfill: headcount_sql.HEADCOUNT_BACKFILL_SQL,
    headcount.headcount_dashboard: headcount_sql.HEADCOUNT_DASHBOARD_SQL,
    headcount.headcount_movement: headcount_sql.HEADCOUNT_MOVEMENT_SQL,
    headcount.talent_metrics: headcount_sql.TALENT_METRICS_SQL,
    headcount.landing_manifest: headcount_sql.LANDING_MANIFEST_SQL,
    loyalty.employee_wallet_map: loyalty_sql.EMPLOYEE_WALLET_MAP_SQL,
    loyalty.loyalty_daily_backfill: loyalty_sql.LOYALTY_DAILY_BACKFILL_SQL,
    loyalty.employee_award_totals: loyalty_sql.EMPLOYEE_AWARD_TOTALS_SQL,
    loyalty.loyalty_match_audit: loyalty_sql.LOYALTY_MATCH_AUDIT_SQL,
    attrition.nested_split: attrition_sql.NESTED_SPLIT_SQL,
    attrition.one_hot_features: attrition_sql.ONE_HOT_FEATURES_SQL,
    attrition.attrition_model_fit: attrition_sql.MODEL_ODDS_SQL,
    attrition.model_validation: attrition_sql.MODEL_VALIDATION_SQL,
    attrition.top_bottom_coefficients: attrition_sql.TOP_BOTTOM_COEFFICIENTS_SQL,
    attrition.attrition_risk: attrition_sql.ATTRITION_RISK_SQL,
    attrition.score_new_cohort: attrition_sql.SCORE_NEW_COHORT_SQL,
    attrition.ranked_past_roster: attrition_sql.RANKED_PAST_ROSTER_SQL,
    attrition.ranked_current_roster: attrition_sql.RANKED_CURRENT_ROSTER_SQL,
    attrition.rank_adjustment_report: attrition_sql.RANK_ADJUSTMENT_REPORT_SQL,
    attrition.rank_outcomes: attrition_sql.RANK_OUTCOMES_SQL,
    attrition.rank_summary: attrition_sql.RANK_SUMMARY_SQL,
    attrition.rank_migration: attrition_sql.RANK_MIGRATION_SQL,
    attrition.subsidiary_backtest: attrition_sql.SUBSIDIARY_BACKTEST_SQL,
    attrition.scenario_bands: attrition_sql.SCENARIO_BANDS_SQL,
    attrition.scenario_costs: attrition_sql.SCENARIO_COSTS_SQL,
    attrition.active_risk_segments: attrition_sql.ACTIVE_RISK_SEGMENTS_SQL,
    attrition.active_risk_matrix: attrition_sql.ACTIVE_RISK_MATRIX_SQL,
    attrition.score_curve: attrition_sql.SCORE_CURVE_SQL,
    attrition.probability_bands: attrition_sql.PROBABILITY_BANDS_SQL,
    pay.attrition_cohort: pay_sql.ATTRITION_COHORT_SQL,
    pay.cohort_row_counts: pay_sql.COHORT_ROW_COUNTS_SQL,
    pay.outcome_population: pay_sql.OUTCOME_POPULATION_SQL,
    pay.grade_summary: pay_sql.GRADE_SUMMARY_SQL,
    pay.adjustment_outcomes: pay_sql.ADJUSTMENT_OUTCOMES_SQL,
    pay.talent_attrition: pay_sql.TALENT_ATTRITION_SQL,
    pay.talent_matrix: pay_sql.TALENT_MATRIX_SQL,
    pay.round_comparison: pay_sql.ROUND_COMPARISON_SQL,
    pay.annualize_market_reference: pay_sql.ANNUALIZE_MARKET_REFERENCE_SQL,
    pay.histogram_fixed: pay_sql.HISTOGRAM_FIXED_SQL,
    pay.category_estimates: pay_sql.CATEGORY_ESTIMATES_SQL,
    pay.pay_woe_table: pay_sql.PAY_WOE_TABLE_SQL,
    pay.woe_encode: pay_sql.WOE_ENCODE_SQL,
    factors.attrition_drivers: factors_sql.ATTRITION_DRIVERS_SQL,
    factors.binning_quality: factors_sql.BINNING_QUALITY_SQL,
    factors.band_dimension: factors_sql.BAND_DIMENSION_SQL,
    factors.histogram_auto: factors_sql.HISTOGRAM_AUTO_SQL,
    factors.category_chosen_estimators: factors_sql.PAY_ESTIMATES_SQL,
    staff.clean_colleagues: staff_sql.CLEAN_COLLEAGUES_SQL,
    staff.clean_adjustments: staff_sql.CLEAN_ADJUSTMENTS_SQL,
    staff.tenure_and_age: staff_sql.TENURE_AND_AGE_SQL,
    staff.recent_year_turnover: staff_sql.RECENT_YEAR_TURNOVER_SQL,
    quality.profile_columns: quality_sql.PROFILE_COLUMNS_SQL,
    quality.unique_values: quality_sql.UNIQUE_VALUES_SQL,
    quality.value_counts: quality_sql.VALUE_COUNTS_SQL,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS_SQL,
    quality.duplicate_key_rows: quality_sql.DUPLICATE_KEY_ROWS_SQL,
    quality.missing_rates: quality_sql.MISSING_RATES_SQL,
    quality.date_gap_summary: quality_sql.DATE_GAP_SUMMARY_SQL,
    quality.tenure_agreement: quality_sql.TENURE_AGREEMENT_SQL,
    quality.mismatch_summary: quality_sql.MISMATCH_SUMMARY_SQL,
    streaming.stream_latest_department: streaming_sql.LATEST_DEPARTMENT_SQL,
    streaming.stream_award_points: streaming_sql.DAILY_AWARD_POINTS_SQL,
    streaming.stream_cohort_scoring: streaming_sql.SCORED_ROWS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, db, query):
    assert_matches_sql(query(spark, data_dir), db, SQL_BY_QUERY[query])


def test_award_export_matches_sql_and_has_consecutive_row_ids(spark, data_dir, db):
    export_df = loyalty.loyalty_awards(spark, data_dir)
    assert export_df.dtypes[0] == ("row_id", "bigint")
    assert sorted(row.row_id for row in export_df.collect()) == list(
        range(1, export_df.count() + 1)
    )
    assert_matches_sql(
        export_df.drop("row_id"), db, loyalty_sql.UNNUMBERED_AWARD_EXPORT_SQL
    )


def test_area_profile_matches_sql_and_is_ranked_by_risk_then_pay_gap(
    spark, data_dir, db
):
    profile_df = attrition.area_risk_profile(spark, data_dir)
    assert_matches_sql(
        profile_df.drop("place"), db, attrition_sql.UNRANKED_AREA_RISK_PROFILE_SQL
    )
    rows = profile_df.orderBy("place").collect()
    sort_keys = [
        (-row.mean_risk, row.pay_gap_pct is None, -(row.pay_gap_pct or 0))
        for row in rows
    ]
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    assert sort_keys == sorted(sort_keys)
