"""DuckDB reference queries for the attrition results, used to independently verify the Spark code.

The model cannot be fitted in SQL. Queries that need scores read its coefficients from an additional table,
``attrition_model (feature, level, coefficient)``, which the caller populates from a separately fitted model.
"""

from rosterlens.plans.pay.sql import (
    OUTCOME_POPULATION_SQL,
    PAY_BANDS_SQL,
    WIDE_COHORT_SQL,
)
from rosterlens.plans.staff.sql import CURRENT_FIRST_ROWS_SQL, STAFF_SQL

NESTED_SPLIT_SQL = f"""
WITH drawn AS (
    SELECT employee_id,
        row_number() OVER (ORDER BY md5('100:' || employee_id), employee_id) <= 3 * count(*) OVER () // 10 AS is_held
    FROM ({WIDE_COHORT_SQL}))
SELECT employee_id, CASE
    WHEN NOT is_held THEN 'test'
    WHEN row_number() OVER (PARTITION BY is_held ORDER BY md5('101:' || employee_id), employee_id)
        <= 4 * count(*) OVER (PARTITION BY is_held) // 5 THEN 'train'
    ELSE 'validation' END AS split
FROM drawn
"""

CURRENT_LEVELS_SQL = f"""
SELECT *, total_adjustment * 100 AS adjustment_pct, market_ratio * 100 AS market_pct, {PAY_BANDS_SQL},
    CASE potential WHEN 1 THEN 'Too Early to Rank' WHEN 2 THEN 'Low Potential' WHEN 3 THEN 'Medium Potential'
        WHEN 4 THEN 'High Potential' END AS potential_level
FROM current_adjustments WHERE employee_id IS NOT NULL
"""

CURRENT_COHORT_SQL = f"SELECT * FROM ({CURRENT_LEVELS_SQL}) SEMI JOIN ({CURRENT_FIRST_ROWS_SQL}) USING (row_no)"

ONE_HOT_FEATURES_SQL = f"""
WITH employees AS (
    SELECT 'past' AS cohort, employee_id, [market_band, adjustment_band, potential_level, performance] AS levels
    FROM ({WIDE_COHORT_SQL})
    UNION ALL
    SELECT 'current', employee_id, [market_band, adjustment_band, potential_level, performance]
    FROM ({CURRENT_COHORT_SQL})),
vocabulary AS (
    SELECT DISTINCT unnest([1, 2, 3, 4]) AS feature_no, unnest(levels) AS level FROM employees WHERE cohort = 'past')
SELECT cohort, employee_id, list(if(levels[feature_no] = level, 1, 0) ORDER BY feature_no, level) AS indicators
FROM employees JOIN vocabulary ON level IS NOT NULL
GROUP BY cohort, employee_id
"""

# Predicted attrition probability for a row with the four feature columns.
P_TERMINATE_SQL = """1 / (1 + exp(-(
    (SELECT coefficient FROM attrition_model WHERE feature = 'intercept')
    + coalesce((SELECT coefficient FROM attrition_model
        WHERE feature = 'market_band' AND level = market_band), 0)
    + coalesce((SELECT coefficient FROM attrition_model
        WHERE feature = 'adjustment_band' AND level = adjustment_band), 0)
    + coalesce((SELECT coefficient FROM attrition_model
        WHERE feature = 'potential_level' AND level = potential_level), 0)
    + coalesce((SELECT coefficient FROM attrition_model
        WHERE feature = 'performance' AND level = performance), 0))))"""

RANKED_PAST_SQL, RANKED_CURRENT_SQL = (f"""
    SELECT *, 1 - p_terminate AS p_stay,
        if(falling = 0, 0, (5 * falling - 1) // (n - 1))::INT AS risk_rank,
        if(rising = 0, 0, (5 * rising - 1) // (n - 1))::INT AS stay_rank
    FROM (
        SELECT *, count(*) OVER () AS n,
            row_number() OVER (ORDER BY p_terminate DESC, employee_id) - 1 AS falling,
            row_number() OVER (ORDER BY p_terminate, employee_id) - 1 AS rising
        FROM (SELECT *, {P_TERMINATE_SQL} AS p_terminate FROM ({cohort})))
    """ for cohort in (WIDE_COHORT_SQL, CURRENT_COHORT_SQL))

ACTIVE_SCORES_SQL = f"SELECT * FROM ({RANKED_PAST_SQL}) WHERE terminated = 0"

ATTRITION_RISK_SQL = f"""
SELECT employee_id, terminated, p_terminate, p_stay, risk_rank, stay_rank FROM ({RANKED_PAST_SQL})
"""

SCORE_NEW_COHORT_SQL = f"""
SELECT employee_id, market_band, adjustment_band, potential_level, performance,
    p_terminate, p_stay, risk_rank, stay_rank
FROM ({RANKED_CURRENT_SQL})
"""

MODEL_ODDS_SQL = "SELECT *, exp(coefficient) AS odds, odds / (1 + odds) AS probability FROM attrition_model"

MODEL_VALIDATION_SQL = f"""
SELECT split, count(*) AS employees, sum(terminated)::BIGINT AS leavers,
    count(*) FILTER (p_terminate <= 0.5 AND terminated = 0) AS tn,
    count(*) FILTER (p_terminate > 0.5 AND terminated = 0) AS fp,
    count(*) FILTER (p_terminate <= 0.5 AND terminated = 1) AS fn,
    count(*) FILTER (p_terminate > 0.5 AND terminated = 1) AS tp,
    (tp + tn) / employees AS accuracy
FROM ({RANKED_PAST_SQL}) JOIN ({NESTED_SPLIT_SQL}) USING (employee_id) GROUP BY split
"""

TOP_BOTTOM_COEFFICIENTS_SQL = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, (row_number() OVER (ORDER BY coefficient {direction}, feature, level))::INT AS place,
        feature, level,
        CASE level WHEN '<0.2' THEN 'Less than 0.2% Salary Adjustment' WHEN '<80' THEN 'Less than 80% Market Ratio'
            ELSE level END AS label,
        coefficient, exp(coefficient) AS odds
    FROM attrition_model WHERE feature <> 'intercept' QUALIFY place <= 3
    """ for side, direction in (("top", "DESC"), ("bottom", "ASC")))

RANKED_PAST_ROSTER_SQL = (
    f"SELECT employee_id, received_adjustment, risk_rank FROM ({RANKED_PAST_SQL})"
)

RANKED_CURRENT_ROSTER_SQL = f"""
SELECT c.*, risk_rank FROM current_adjustments c JOIN ({RANKED_CURRENT_SQL}) USING (employee_id)
"""

RANK_ADJUSTMENT_REPORT_SQL = f"""
SELECT risk_rank, terminated, received_adjustment, count(*) AS employees,
    avg(raise_pct) AS mean_raise_pct, min(raise_pct) AS min_raise_pct, max(raise_pct) AS max_raise_pct
FROM (
    SELECT *, (final_salary - annualized_rate) / nullif(annualized_rate, 0) * 100 AS raise_pct
    FROM ({RANKED_PAST_SQL}))
WHERE received_adjustment IS NOT NULL GROUP BY ALL
"""

RANK_OUTCOMES_SQL = f"""
SELECT 'past' AS cohort, risk_rank, terminated, count(*) AS employees FROM ({RANKED_PAST_SQL}) GROUP BY ALL
UNION ALL
SELECT 'current', risk_rank, if(terminated = 'Yes', 1, 0), count(*)
FROM ({RANKED_CURRENT_SQL}) LEFT JOIN ({OUTCOME_POPULATION_SQL}) ON id_win = employee_id GROUP BY ALL
"""

RANK_SUMMARY_SQL = f"""
SELECT cohort, ranking, rank_value, count(*) AS employees,
    min(p_terminate) AS min_p_terminate, max(p_terminate) AS max_p_terminate
FROM (
    SELECT 'past' AS cohort, p_terminate, risk_rank, stay_rank FROM ({RANKED_PAST_SQL})
    UNION ALL SELECT 'current', p_terminate, risk_rank, stay_rank FROM ({RANKED_CURRENT_SQL}))
UNPIVOT (rank_value FOR ranking IN (risk_rank, stay_rank))
GROUP BY ALL
"""

RANK_MIGRATION_SQL = f"""
SELECT p.risk_rank AS past_rank, c.risk_rank AS current_rank, count(*) AS employees,
    sum(terminated)::BIGINT AS leavers, avg(p.p_terminate) AS past_mean_risk, avg(c.p_terminate) AS current_mean_risk
FROM ({RANKED_PAST_SQL}) p JOIN ({RANKED_CURRENT_SQL}) c USING (employee_id) GROUP BY ALL
"""

SUBSIDIARY_BACKTEST_SQL = f"""
SELECT r.row_no, employee_id, p_terminate, if(s.terminated = 'Yes', 1, 0) AS terminated
FROM subsidiary_roster r JOIN ({RANKED_CURRENT_SQL}) USING (employee_id)
LEFT JOIN ({STAFF_SQL}) s ON id_win = employee_id
WHERE termination_category IS DISTINCT FROM 'Involuntary'
"""

SCENARIO_BANDS_SQL = f"""
WITH raises AS (
    SELECT c.area, unnest(['past', 'scenario_1', 'scenario_2', 'scenario_3']) AS scenario,
        unnest([p.risk_rank, c.risk_rank, c.risk_rank, c.risk_rank]) AS risk_rank,
        unnest([final_adjustment / nullif(p.annualized_rate, 0), scenario_1 / nullif(c.annualized_rate, 0),
            scenario_2 / nullif(c.annualized_rate, 0), scenario_3 / nullif(c.annualized_rate, 0)]) * 100 AS raise_pct
    FROM ({RANKED_PAST_SQL}) p JOIN ({RANKED_CURRENT_SQL}) c USING (employee_id) WHERE c.area IS NOT NULL),
grid AS (
    SELECT *, unnest(['>=0', '>0 and <=3', '>3 and <=8', '>8']) AS band,
        unnest([-100, 0.1, 3, 8]) AS lower_edge, unnest([0.1, 3, 8, 1000]) AS upper_edge
    FROM (SELECT DISTINCT scenario, area, unnest([0, 1, 2, 3, 4]) AS risk_rank FROM raises))
SELECT scenario, area, risk_rank, band,
    count(*) FILTER (raise_pct > lower_edge AND raise_pct <= upper_edge) AS employees
FROM grid LEFT JOIN raises USING (scenario, area, risk_rank) GROUP BY ALL
"""

SCENARIO_COSTS_SQL = f"""
SELECT c.area, c.risk_rank, count(*) AS employees,
    avg(scenario_1 / nullif(c.annualized_rate, 0) * 100) AS mean_scenario_1_pct,
    avg(scenario_2 / nullif(c.annualized_rate, 0) * 100) AS mean_scenario_2_pct,
    avg(scenario_3 / nullif(c.annualized_rate, 0) * 100) AS mean_scenario_3_pct,
    avg(c.annualized_rate) AS mean_pay, avg(final_adjustment) AS mean_past_adjustment
FROM ({RANKED_PAST_SQL}) p JOIN ({RANKED_CURRENT_SQL}) c USING (employee_id) WHERE c.area IS NOT NULL GROUP BY ALL
"""

# Omits ``place``, because the sort order is sensitive to floating-point differences in the means between engines.
UNRANKED_AREA_RISK_PROFILE_SQL = f"""
WITH baseline AS (
    SELECT area, avg(terminated) AS past_attrition_rate, avg(p_terminate) AS past_mean_risk,
        avg(annualized_rate) AS past_mean_pay, avg(final_adjustment) AS past_mean_adjustment
    FROM ({RANKED_PAST_SQL}) GROUP BY area),
present AS (
    SELECT area, risk_rank, count(*) AS employees, avg(p_terminate) AS mean_risk, avg(annualized_rate) AS mean_pay
    FROM ({RANKED_CURRENT_SQL}) GROUP BY ALL)
SELECT *, mean_pay - past_mean_pay AS pay_gap, pay_gap / nullif(mean_pay, 0) * 100 AS pay_gap_pct
FROM present JOIN baseline USING (area) WHERE past_attrition_rate > 0
"""

ACTIVE_RISK_SEGMENTS_SQL = f"""
SELECT dimension, level, count(*) AS employees, avg(p_terminate) AS mean_risk, avg(hipo_hiper) AS hipo_hiper_share,
    avg(hot_skill) AS hot_skill_share, avg(top_talent) AS top_talent_share, avg(adjustment_pct) AS mean_adjustment_pct
FROM ({ACTIVE_SCORES_SQL}) UNPIVOT (level FOR dimension IN (performance, potential))
GROUP BY dimension, level
"""

ACTIVE_RISK_MATRIX_SQL = f"""
SELECT potential,
    avg(p_terminate) FILTER (performance = 'Developing Contributor') AS developing_contributor,
    avg(p_terminate) FILTER (performance = 'Exceptional Contributor') AS exceptional_contributor,
    avg(p_terminate) FILTER (performance = 'Not Performing') AS not_performing,
    avg(p_terminate) FILTER (performance = 'Successful Contributor') AS successful_contributor
FROM ({ACTIVE_SCORES_SQL}) WHERE potential IS NOT NULL GROUP BY potential
HAVING coalesce(developing_contributor, exceptional_contributor, not_performing, successful_contributor) IS NOT NULL
"""

SCORE_CURVE_SQL = f"""
SELECT row_number() OVER (ORDER BY p_terminate DESC) - 1 AS place, p_terminate FROM ({ACTIVE_SCORES_SQL})
"""

PROBABILITY_BANDS_SQL = f"""
SELECT band_no, band, count(p_terminate) AS employees
FROM (VALUES (0, '<20', -100, 0.2), (1, '20-40', 0.2, 0.4), (2, '40-60', 0.4, 0.6), (3, '60-80', 0.6, 0.8),
    (4, '>', 0.8, 100)) AS bands(band_no, band, lower_edge, upper_edge)
LEFT JOIN ({ACTIVE_SCORES_SQL}) ON p_terminate > lower_edge AND p_terminate <= upper_edge
GROUP BY ALL
"""
