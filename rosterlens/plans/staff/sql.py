"""DuckDB reference queries that independently validate the Spark staff results."""

STAFF_SQL = """
SELECT * FROM colleagues
WHERE row_no IN (SELECT min(row_no) FROM colleagues WHERE id_win IS NOT NULL GROUP BY id_win)
"""

CLEAN_ADJUSTMENTS_SQL = """
SELECT * FROM past_adjustments
WHERE row_no IN (SELECT min(row_no) FROM past_adjustments WHERE employee_id IS NOT NULL GROUP BY employee_id)
"""

CURRENT_FIRST_ROWS_SQL = """
SELECT * FROM current_adjustments
WHERE row_no IN (SELECT min(row_no) FROM current_adjustments WHERE employee_id IS NOT NULL GROUP BY employee_id)
"""

CLEAN_COLLEAGUES_SQL = rf"""
SELECT
    * EXCLUDE (org_subtype, fte, seniority_date) REPLACE (
        trim(regexp_replace(lower(job_function), '[[:space:]]+', ' ', 'g'), ' ') AS job_function,
        trim(regexp_replace(lower(compensation_plan), '[[:space:]]+', ' ', 'g'), ' ') AS compensation_plan),
    org_subtype AS supervisory_org_subtype,
    CASE WHEN regexp_full_match(fte, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(fte AS DOUBLE))
        THEN try_cast(fte AS DOUBLE) END AS fte,
    CASE WHEN regexp_full_match(seniority_date, ' *\d\d\d\d-\d\d-\d\d *')
        THEN try_cast(seniority_date AS DATE) END AS seniority_date
FROM ({STAFF_SQL})
"""

STAFF_SERVICE_SQL = f"""
SELECT
    * REPLACE (if(terminated = 'Yes', 1, 0) AS terminated),
    coalesce(termination_date, DATE '2024-01-27') AS reference_date,
    round_even(date_diff('month', hire_date, reference_date) / 12, 0)::INT AS tenure,
    round_even(date_diff('month', date_of_birth, reference_date) / 12, 0)::INT AS age,
    coalesce(position_date > original_hire_date, false) AS promotion
FROM ({CLEAN_COLLEAGUES_SQL})
"""

TENURE_AND_AGE_SQL = f"SELECT id_win, terminated, reference_date, tenure, age, promotion FROM ({STAFF_SERVICE_SQL})"

RECENT_YEAR_TURNOVER_SQL = f"""
WITH staff AS ({STAFF_SQL}),
hired AS (SELECT year(hire_date) AS in_year FROM staff WHERE hire_date <= DATE '2024-01-27'),
gone AS (
    SELECT year(termination_date) AS in_year, termination_category FROM staff
    WHERE terminated = 'Yes' AND termination_date <= DATE '2024-01-27')
SELECT
    2024 - years_back AS year,
    years_back,
    (SELECT count(*) FROM hired WHERE in_year = 2024 - years_back) AS hires,
    (SELECT count(*) FROM gone WHERE in_year = 2024 - years_back) AS leavers,
    (SELECT count(*) FROM gone WHERE in_year = 2024 - years_back AND termination_category = 'Involuntary')
        AS involuntary_leavers
FROM (VALUES (0), (1), (2)) AS years(years_back)
"""

EXPORTED_PAY_ROUND_SQL = "SELECT * FROM current_adjustments"
