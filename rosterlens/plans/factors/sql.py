"""DuckDB reference queries for the attrition feature analysis, used to cross-check the Spark implementation."""

from rosterlens.plans.staff.sql import CLEAN_COLLEAGUES_SQL, STAFF_SERVICE_SQL

STAFF_BANDS_SQL = """
SELECT feature, band_no, lower_edge::DOUBLE AS lower_edge, upper_edge::DOUBLE AS upper_edge, label
FROM (VALUES
    ('age', 0, 0, 25, ' <25'), ('age', 1, 25, 35, '25 - 35'), ('age', 2, 35, 50, '35 - 50'),
    ('age', 3, 50, 58, '50 - 58'), ('age', 4, 58, 100, '>58'),
    ('tenure', 0, 0, 0.5, ' <0.5'), ('tenure', 1, 0.5, 2.5, '0.5 - 2.5'), ('tenure', 2, 2.5, 6.5, '2.5 - 6.5'),
    ('tenure', 3, 6.5, 10.5, '6.5 - 10.5'), ('tenure', 4, 10.5, 65, '>10.5'),
    ('base_pay', 0, 0, 16, ' <16'), ('base_pay', 1, 16, 18.2, '16 - 18.2'), ('base_pay', 2, 18.2, 22.4, '18.2 - 22.4'),
    ('base_pay', 3, 22.4, 24.8, '22.4 - 24.8'), ('base_pay', 4, 24.8, 26, '24.8 - 26'), ('base_pay', 5, 26, 40, '>26'),
    ('weekly_hours', 0, 0, 22, ' <22'), ('weekly_hours', 1, 22, 38, '22 - 38'), ('weekly_hours', 2, 38, 50, '>38')
) AS bands(feature, band_no, lower_edge, upper_edge, label)
"""

NUMERIC_VALUES_SQL = f"""
WITH staff AS ({STAFF_SERVICE_SQL})
SELECT 'age' AS feature, age::DOUBLE AS value, terminated FROM staff
UNION ALL SELECT 'tenure', tenure, terminated FROM staff
UNION ALL SELECT 'base_pay', base_pay, terminated FROM staff
UNION ALL SELECT 'weekly_hours', weekly_hours, terminated FROM staff
"""

CATEGORY_LEVELS_SQL = f"""
WITH staff AS ({STAFF_SERVICE_SQL})
SELECT 'promotion' AS feature, promotion::VARCHAR AS level, terminated FROM staff
UNION ALL SELECT 'job_function', job_function, terminated FROM staff
UNION ALL SELECT 'time_type', time_type, terminated FROM staff
UNION ALL SELECT 'employee_type', employee_type, terminated FROM staff
UNION ALL SELECT 'gender', gender, terminated FROM staff
UNION ALL SELECT 'pay_group', pay_group, terminated FROM staff
"""

BAND_DIMENSION_SQL = f"""
SELECT b.feature, band_no, lower_edge, upper_edge, label, count(value) AS employees
FROM ({STAFF_BANDS_SQL}) b
LEFT JOIN ({NUMERIC_VALUES_SQL}) v ON v.feature = b.feature AND value >= lower_edge AND value < upper_edge
GROUP BY ALL
"""

# Continues a WITH clause that defines observed(feature, level, terminated).
WOE_CTES_SQL = """
counts AS (
    SELECT feature, level, count(*) AS employees, sum(terminated)::BIGINT AS leavers
    FROM observed WHERE level IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT *,
        nullif(employees - leavers, 0) / sum(employees - leavers) OVER (PARTITION BY feature) AS s,
        nullif(leavers, 0) / sum(leavers) OVER (PARTITION BY feature) AS l
    FROM counts)
SELECT feature, level, employees, leavers, ln(s / l) AS woe, (s - l) * ln(s / l) AS iv FROM shares
"""

ATTRITION_DRIVERS_SQL = f"""
WITH observed AS (
    SELECT b.feature, label AS level, terminated
    FROM ({STAFF_BANDS_SQL}) b
    JOIN ({NUMERIC_VALUES_SQL}) v ON v.feature = b.feature AND value >= lower_edge AND value < upper_edge
    UNION ALL
    SELECT * FROM ({CATEGORY_LEVELS_SQL}) WHERE feature <> 'pay_group' OR level IN ('Weekly', 'Bi-weekly')),
{WOE_CTES_SQL}
"""

BINNING_QUALITY_SQL = f"""
WITH shares AS (
    SELECT *, leavers / employees AS rate,
        (employees - leavers) / nullif(sum(employees - leavers) OVER (PARTITION BY feature), 0) AS s,
        leavers / nullif(sum(leavers) OVER (PARTITION BY feature), 0) AS l
    FROM ({ATTRITION_DRIVERS_SQL})),
compared AS (
    SELECT a.feature, a.level, a.iv, a.s, a.l,
        sum(a.l * b.s * sign(a.rate - b.rate)) AS concordance,
        abs(sum(b.s - b.l) FILTER (b.rate <= a.rate)) AS gap
    FROM shares a JOIN shares b USING (feature)
    GROUP BY ALL)
SELECT
    feature,
    count(*)::INT AS levels,
    sum(coalesce(iv, 0)) FILTER (s + l IS NOT NULL) AS iv,
    sum(coalesce(s * ln(nullif(s, 0) * 2 / (s + l)), 0) + coalesce(l * ln(nullif(l, 0) * 2 / (s + l)), 0))
        FILTER (s + l IS NOT NULL) / 2 AS js,
    sum(concordance) AS gini,
    max(gap) AS ks
FROM compared GROUP BY feature
"""

HISTOGRAM_AUTO_SQL = f"""
WITH present AS (SELECT * FROM ({NUMERIC_VALUES_SQL}) WHERE value IS NOT NULL),
spread AS (
    SELECT feature, count(*) AS n, min(value) AS lo, max(value) - min(value) AS r,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS q
    FROM present GROUP BY feature),
layout AS (
    SELECT *,
        if(r = 0, 1, ceil(greatest(log2(n) + 1, least(r * pow(n, 1 / 3) / nullif(2 * q, 0), 2 * sqrt(n)))))::INT AS k
    FROM spread),
placed AS (
    SELECT feature, value, if(r = 0, 0, least(k - 1, floor((value - lo) * k / r))) AS bin_no
    FROM present JOIN layout USING (feature))
SELECT feature, bins.bin_no::INT AS bin_no, lo + bins.bin_no * r / k AS lower_edge,
    lo + (bins.bin_no + 1) * r / k AS upper_edge, count(value) AS employees
FROM (SELECT *, unnest(range(k)) AS bin_no FROM layout) bins LEFT JOIN placed USING (feature, bin_no)
GROUP BY ALL
"""

PAY_ESTIMATES_SQL = f"""
WITH targets AS (
    UNPIVOT (FROM ({CLEAN_COLLEAGUES_SQL}) WHERE base_pay IS NOT NULL)
    ON terminated, termination_category, time_type, employee_type, gender, pay_group, meal_flag, on_leave,
        supervisory_org_subtype
    INTO NAME attribute VALUE category),
placed AS (
    SELECT attribute, category, base_pay, count(*) OVER (PARTITION BY attribute, category) AS n,
        row_number() OVER (PARTITION BY attribute, category ORDER BY base_pay) AS place
    FROM targets)
SELECT attribute, category, unnest(['mean', 'median', 'sum', 'stddev', 'trimmed_mean']) AS estimator,
    count(*) AS employees,
    unnest([avg(base_pay), median(base_pay), sum(base_pay), stddev_samp(base_pay),
        avg(base_pay) FILTER (place > n // 10 AND place <= n - n // 10)]) AS estimate
FROM placed GROUP BY attribute, category
"""
