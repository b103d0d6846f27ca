"""DuckDB reference queries for the headcount results, used to validate the Spark code independently."""

from rosterlens.plans.staff.sql import STAFF_SQL

CODED_TIME_ENTRIES_SQL = r"""
SELECT emple_id, appl_dt,
    try_cast(regexp_extract(bus_strc_path_desc, '(?:^|/)([0-9])[^/]*/[^/]*$', 1) AS INT) AS department_code
FROM timekeeping
"""

# Snapshot rows for every week, without the tenure flags, which depend on the as-of date.
CATEGORIZED_STAFF_SQL = rf"""
WITH worked AS (
    SELECT * FROM (SELECT DISTINCT report_effective_date FROM headcount)
    JOIN ({CODED_TIME_ENTRIES_SQL}) ON appl_dt BETWEEN report_effective_date - 6 AND report_effective_date
    QUALIFY appl_dt = max(appl_dt) OVER (PARTITION BY emple_id, report_effective_date))
SELECT
    h.*, yr_num AS year, wk_of_yr_num AS week,
    coalesce(regexp_replace(replace(work_shift, '(Canada)', ''), '^[[:space:]\pZ]+|[[:space:]\pZ]+$', '', 'g'),
        'Not applicable') AS shift_type,
    CASE coalesce(department_code, -1) WHEN -1 THEN 'Not applicable' WHEN 1 THEN 'Grocery' WHEN 3 THEN 'Repack'
        WHEN 4 THEN 'Frozen' ELSE 'Perishable' END AS category,
    if(lower(gender) <> 'b) man/boy', 'yes', 'no') AS gfw
FROM headcount h
LEFT JOIN (SELECT DISTINCT emple_id, report_effective_date, department_code FROM worked) w
    ON w.emple_id = h.employee_id AND w.report_effective_date = h.report_effective_date
LEFT JOIN fiscal_calendar ON cal_dt = h.report_effective_date
WHERE lower(cch_level_03) = 'distribution center' AND lower(active_status) = 'yes' AND store_support_colleague IS NULL
"""

WEEKLY_HEADCOUNT_SQL = f"""
SELECT DISTINCT year, week, cost_center_id, time_type, shift_type, category, gfw,
    if(DATE '2024-01-27' - hire_date <= 90, 'yes', 'no') AS three_months,
    if(DATE '2024-01-27' - hire_date <= 365, 'yes', 'no') AS first_year,
    employee_id, on_leave, hire_date, pay_rate_type, job_category
FROM ({CATEGORIZED_STAFF_SQL})
WHERE report_effective_date = (SELECT max(report_effective_date) FROM headcount)
"""

HEADCOUNT_BACKFILL_SQL = f"""
SELECT DISTINCT report_effective_date, year, week, cost_center_id, time_type, shift_type, category, gfw,
    if(report_effective_date - hire_date <= 90, 'yes', 'no') AS three_months,
    if(report_effective_date - hire_date <= 365, 'yes', 'no') AS first_year,
    employee_id, on_leave, hire_date, pay_rate_type, job_category
FROM ({CATEGORIZED_STAFF_SQL})
WHERE report_effective_date IS NOT NULL
"""

HEADCOUNT_DASHBOARD_SQL = f"""
SELECT year, week, cost_center_id, category, shift_type, count(DISTINCT employee_id) AS heads,
    count(DISTINCT employee_id) FILTER (three_months = 'yes') AS three_months_heads,
    count(DISTINCT employee_id) FILTER (first_year = 'yes') AS first_year_heads,
    count(DISTINCT employee_id) FILTER (gfw = 'yes') AS gfw_heads,
    count(DISTINCT employee_id) FILTER (on_leave = 'Yes') AS on_leave_heads
FROM ({WEEKLY_HEADCOUNT_SQL}) WHERE employee_id IS NOT NULL
GROUP BY ALL
"""

HEADCOUNT_MOVEMENT_SQL = """
WITH dates AS (
    SELECT report_effective_date, lag(report_effective_date) OVER (ORDER BY report_effective_date) AS previous
    FROM (SELECT DISTINCT report_effective_date FROM headcount WHERE report_effective_date IS NOT NULL)),
members AS (
    SELECT DISTINCT report_effective_date, cost_center_id, employee_id, true AS is_member FROM headcount
    WHERE lower(active_status) = 'yes' AND cost_center_id IS NOT NULL AND employee_id IS NOT NULL),
earlier AS (
    SELECT d.report_effective_date, cost_center_id, employee_id, true AS was_member
    FROM dates d JOIN members m ON m.report_effective_date = d.previous),
compared AS (SELECT * FROM members FULL JOIN earlier USING (report_effective_date, cost_center_id, employee_id))
SELECT report_effective_date, cost_center_id, yr_num AS year, wk_of_yr_num AS week, count(is_member) AS heads,
    if(previous IS NULL, NULL, count(*) FILTER (was_member IS NULL)) AS arrivals,
    if(previous IS NULL, NULL, count(*) FILTER (is_member IS NULL)) AS departures
FROM compared JOIN dates USING (report_effective_date) LEFT JOIN fiscal_calendar ON cal_dt = report_effective_date
GROUP BY report_effective_date, cost_center_id, yr_num, wk_of_yr_num, previous
"""

TALENT_METRICS_SQL = f"""
WITH listed AS (
    SELECT cost_center_id, trim(regexp_replace(lower(division), '[[:space:]]+', ' ', 'g'), ' ') AS assigned
    FROM cost_centers QUALIFY row_number() OVER (PARTITION BY cost_center_id ORDER BY row_no) = 1),
reported AS (
    SELECT * FROM headcount
    LEFT JOIN (FROM listed WHERE assigned IN ('distribution', 'retail', 'pharmacy')) USING (cost_center_id)
    WHERE lower(active_status) = 'yes' AND employee_id IS NOT NULL AND report_effective_date IS NOT NULL),
weeks AS (
    SELECT employee_id, report_effective_date, coalesce(min(assigned), 'unassigned') AS own_division,
        min(hire_date) AS hired, bool_or(on_leave = 'Yes') AS is_on_leave
    FROM reported GROUP BY ALL),
careers AS (
    SELECT *, terminated = 'Yes' AND termination_date - report_effective_date BETWEEN 1 AND 7 AS is_leaving
    FROM weeks LEFT JOIN ({STAFF_SQL}) ON employee_id = id_win::VARCHAR)
SELECT coalesce(own_division, 'all') AS division, report_effective_date, count(*) AS heads,
    count(*) FILTER (report_effective_date - hired BETWEEN 0 AND 90) AS new_hires,
    count(*) FILTER (is_on_leave) AS on_leave_heads,
    count(*) FILTER (position_date > original_hire_date AND report_effective_date - position_date BETWEEN 0 AND 365)
        AS promoted,
    count(*) FILTER (is_leaving) AS leavers,
    count(*) FILTER (is_leaving AND termination_category = 'Voluntary') AS voluntary_leavers,
    count(*) FILTER (id_win IS NULL) AS unmatched_heads,
    new_hires / heads * 100 AS new_hire_pct, promoted / heads * 100 AS promotion_pct,
    leavers / heads * 100 AS turnover_pct
FROM careers GROUP BY report_effective_date, ROLLUP (own_division)
"""

LANDING_MANIFEST_SQL = """
SELECT split_part(file_path, '/', 2) AS file_name, octet_length(content) AS size_bytes,
    ends_with(file_path, '.csv') AS is_csv, row_number() OVER (ORDER BY file_path) AS place
FROM landing_files WHERE regexp_full_match(file_path, 'headcount/[^/]+')
"""

RELOADED_HISTORY_SQL = """
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM headcount
"""

COPIED_TIME_ENTRIES_SQL = "SELECT * FROM timekeeping"
