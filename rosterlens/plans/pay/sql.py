"""DuckDB reference queries that independently validate the Spark pay-round results."""

from rosterlens.plans.factors.sql import WOE_CTES_SQL
from rosterlens.plans.staff.sql import (
    CLEAN_ADJUSTMENTS_SQL,
    CURRENT_FIRST_ROWS_SQL,
    STAFF_SQL,
)

PAY_BANDS_SQL = """
    CASE WHEN adjustment_pct > -100 AND adjustment_pct <= 0.2 THEN '<0.2'
        WHEN adjustment_pct > 0.2 AND adjustment_pct <= 3 THEN '0.2-3'
        WHEN adjustment_pct > 3 AND adjustment_pct <= 1000 THEN '>3' END AS adjustment_band,
    CASE WHEN market_pct > -100 AND market_pct <= 80 THEN '<80'
        WHEN market_pct > 80 AND market_pct <= 95 THEN '80-100'
        WHEN market_pct > 95 AND market_pct <= 130 THEN '100-130'
        WHEN market_pct > 130 AND market_pct <= 1000 THEN '>130' END AS market_band
"""

WIDE_COHORT_SQL = f"""
SELECT employee_id, grade, area, performance, potential, annualized_rate, final_adjustment, hire_date,
    termination_date, if(s.terminated = 'Yes', 1, 0) AS terminated, if(p.top_talent = 'Yes', 1, 0) AS top_talent,
    if(p.hipo_hiper = 'Yes', 1, 0) AS hipo_hiper, if(p.hot_skill = 'Yes', 1, 0) AS hot_skill,
    adjustment_diff * 100 AS adjustment_pct, final_salary / nullif(market_annualized, 0) * 100 AS market_pct,
    {PAY_BANDS_SQL},
    CASE WHEN potential = 'Too Early to Rank' THEN potential
        WHEN potential IN ('Low', 'Medium', 'High') THEN potential || ' Potential' END AS potential_level,
    received_adjustment, final_salary
FROM ({CLEAN_ADJUSTMENTS_SQL}) p LEFT JOIN ({STAFF_SQL}) s ON id_win = employee_id
WHERE termination_category IS DISTINCT FROM 'Involuntary'
"""

ATTRITION_COHORT_SQL = (
    f"SELECT * EXCLUDE (received_adjustment, final_salary) FROM ({WIDE_COHORT_SQL})"
)

COHORT_ROW_COUNTS_SQL = f"WITH staff AS ({STAFF_SQL})" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
        (SELECT count(*) FROM {table}) AS source_rows,
        (SELECT count(employee_id) FROM {table}) AS keyed_rows,
        count(*) AS employees,
        (SELECT count(employee_id) FROM {table} LEFT JOIN colleagues ON id_win = employee_id) AS fanned_rows,
        count(*) FILTER (id_win IS NULL) AS unmatched,
        count(*) FILTER (termination_category = 'Involuntary') AS involuntary,
        employees - involuntary AS kept,
        count(*) FILTER (terminated = 'Yes' AND termination_category IS DISTINCT FROM 'Involuntary') AS leavers
    FROM (SELECT DISTINCT employee_id FROM {table} WHERE employee_id IS NOT NULL)
    LEFT JOIN staff ON id_win = employee_id
    """ for table in ("past_adjustments", "subsidiary_roster"))

OUTCOME_POPULATION_SQL = f"""
WITH kept AS (SELECT * FROM ({STAFF_SQL}) WHERE termination_category IS DISTINCT FROM 'Involuntary')
SELECT id_win, 'recent_leaver' AS population, terminated, termination_date
FROM kept WHERE termination_date >= DATE '2022-02-01'
UNION ALL
SELECT id_win, 'active', terminated, termination_date FROM kept WHERE terminated IS NULL
"""

GRADE_SUMMARY_SQL = f"""
SELECT grade, sum(terminated)::BIGINT AS leavers, avg(annualized_rate) AS mean_pay,
    avg(adjustment_pct) AS mean_adjustment_pct, avg(market_pct) AS mean_market_pct
FROM ({WIDE_COHORT_SQL}) WHERE grade IS NOT NULL GROUP BY grade
"""

ADJUSTMENT_OUTCOMES_SQL = f"""
WITH cohort AS ({WIDE_COHORT_SQL})
SELECT 'grade' AS scope, received_adjustment, terminated, grade, count(*) AS employees,
    avg(adjustment_pct) AS mean_adjustment_pct
FROM cohort WHERE received_adjustment = 1 AND grade IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'total', received_adjustment, terminated, NULL, count(employee_id), NULL
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cases(received_adjustment, terminated)
LEFT JOIN cohort USING (received_adjustment, terminated)
GROUP BY received_adjustment, terminated
"""

TALENT_ATTRITION_SQL = f"""
SELECT dimension, level, count(*) AS employees, sum(terminated)::BIGINT AS leavers,
    leavers / employees * 100 AS attrition_pct, avg(hipo_hiper) AS hipo_hiper_share,
    avg(hot_skill) AS hot_skill_share, avg(top_talent) AS top_talent_share, avg(adjustment_pct) AS mean_adjustment_pct
FROM ({WIDE_COHORT_SQL}) UNPIVOT (level FOR dimension IN (performance, potential))
GROUP BY dimension, level
"""

TALENT_MATRIX_SQL = f"""
SELECT potential,
    avg(terminated) FILTER (performance = 'Developing Contributor') AS developing_contributor,
    avg(terminated) FILTER (performance = 'Exceptional Contributor') AS exceptional_contributor,
    avg(terminated) FILTER (performance = 'Not Performing') AS not_performing,
    avg(terminated) FILTER (performance = 'Successful Contributor') AS successful_contributor
FROM ({WIDE_COHORT_SQL}) WHERE potential IS NOT NULL GROUP BY potential
HAVING coalesce(developing_contributor, exceptional_contributor, not_performing, successful_contributor) IS NOT NULL
"""

ROUND_COMPARISON_SQL = """
SELECT employee_id, x.row_no AS row_no_x, y.row_no AS row_no_y, x.area AS area_x, y.area AS area_y,
    x.performance AS performance_x, y.performance AS performance_y, x.potential AS potential_x,
    y.potential AS potential_y, x.annualized_rate AS annualized_rate_x, y.annualized_rate AS annualized_rate_y,
    total_adjustment, adjustment_diff, grade, x.annualized_rate - y.annualized_rate AS pay_change,
    pay_change / nullif(y.annualized_rate, 0) * 100 AS pay_change_pct
FROM current_adjustments x JOIN past_adjustments y USING (employee_id)
"""

ANNUALIZE_MARKET_REFERENCE_SQL = """
SELECT row_no, employee_id, grade, coalesce(grade LIKE '%Hourly%', false) AS is_hourly, market_reference,
    market_annualized, market_reference * if(is_hourly, 280, 1) AS computed_annualized,
    computed_annualized - market_annualized AS difference
FROM past_adjustments WHERE employee_id IS NOT NULL
"""

HISTOGRAM_FIXED_SQL = f"""
WITH cohort AS ({WIDE_COHORT_SQL}),
present AS (
    SELECT * FROM (
        SELECT 'past_adjustment' AS series, adjustment_pct AS value FROM cohort
        UNION ALL SELECT 'past_market', market_pct FROM cohort
        UNION ALL SELECT 'current_adjustment', total_adjustment * 100 FROM ({CURRENT_FIRST_ROWS_SQL}))
    WHERE value IS NOT NULL),
layout AS (
    SELECT series, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS lo, max(value) + margin AS hi
    FROM present GROUP BY series),
placed AS (
    SELECT series, value, least(9, floor((value - lo) * 10 / (hi - lo))) AS bin_no
    FROM present JOIN layout USING (series))
SELECT series, bins.bin_no::INT AS bin_no, lo + bins.bin_no * (hi - lo) / 10 AS lower_edge,
    lo + (bins.bin_no + 1) * (hi - lo) / 10 AS upper_edge, count(value) AS employees
FROM (SELECT *, unnest(range(10)) AS bin_no FROM layout) bins LEFT JOIN placed USING (series, bin_no)
GROUP BY ALL
"""

CATEGORY_ESTIMATES_SQL = f"""
SELECT attribute, category, count(*) AS employees, avg(target) AS estimate,
    quantile_cont(target, 0.25) AS p25, quantile_cont(target, 0.5) AS p50, quantile_cont(target, 0.75) AS p75,
    estimate - 1.96 * stddev_samp(target) / sqrt(employees) AS ci_low,
    estimate + 1.96 * stddev_samp(target) / sqrt(employees) AS ci_high,
    estimate < 0 AS is_negative
FROM (SELECT *, adjustment_diff * 100 AS target FROM ({CLEAN_ADJUSTMENTS_SQL}) WHERE adjustment_diff IS NOT NULL)
UNPIVOT (category FOR attribute IN (grade, area, performance, potential, top_talent, hipo_hiper, hot_skill))
GROUP BY attribute, category
"""

PAY_WOE_TABLE_SQL = f"""
WITH observed AS (SELECT * FROM ({WIDE_COHORT_SQL}) UNPIVOT (level FOR feature IN (adjustment_band, market_band))),
{WOE_CTES_SQL}
"""

WOE_ENCODE_SQL = f"""
WITH evidence AS ({PAY_WOE_TABLE_SQL})
SELECT employee_id, terminated, a.woe AS woe_adjustment, m.woe AS woe_market
FROM ({WIDE_COHORT_SQL})
LEFT JOIN evidence a ON a.feature = 'adjustment_band' AND a.level = adjustment_band
LEFT JOIN evidence m ON m.feature = 'market_band' AND m.level = market_band
"""
