"""DuckDB reference queries that independently validate the Spark data-quality reports."""

from rosterlens.plans.staff.sql import STAFF_SERVICE_SQL, STAFF_SQL

PROFILE_COLUMNS_SQL = """
WITH cells AS (
    SELECT 'colleagues' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM colleagues)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'past_adjustments', *
    FROM (SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM past_adjustments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
declared AS (
    SELECT 'colleagues' AS table_name, column_name, column_type FROM (DESCRIBE colleagues)
    UNION ALL SELECT 'past_adjustments', column_name, column_type FROM (DESCRIBE past_adjustments)),
typed AS (
    SELECT *,
        if(column_type IN ('BIGINT', 'INTEGER', 'DOUBLE'), try_cast(cell AS DOUBLE), NULL) AS number,
        if(column_type = 'DATE', try_cast(cell AS DATE), NULL) AS on_day
    FROM cells JOIN declared USING (table_name, column_name))
SELECT
    table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    count(cell) AS present,
    count(*) - count(cell) AS missing,
    if(column_type = 'DOUBLE', count(DISTINCT number), count(DISTINCT cell)) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean, stddev_samp(number) AS stddev,
    min(on_day) AS min_date, max(on_day) AS max_date
FROM typed GROUP BY table_name, column_name, column_type
"""

UNIQUE_VALUES_SQL = """
WITH found AS (
    SELECT 'colleagues' AS table_name, column_name, value FROM colleagues
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (compensation_plan, meal_flag, on_leave, org_subtype, terminated))
    UNION
    SELECT 'past_adjustments', column_name, value FROM past_adjustments
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (potential, performance))
    UNION
    SELECT 'current_adjustments', 'potential', potential::VARCHAR FROM current_adjustments)
SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name, column_name ORDER BY value NULLS LAST))::INT AS place, value
FROM found
"""

VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS frequency,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS place
FROM ({STAFF_SQL})
UNPIVOT (value FOR column_name IN (
    terminated, termination_category, job_function, time_type, employee_type, gender, pay_group))
GROUP BY column_name, value
"""

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS employee_id, count(*) AS row_count, any_value(versions) AS versions,
        min(row_no) AS first_row_no, max(row_no) AS last_row_no
    FROM {table}
    JOIN (SELECT {key}, count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM {table}) GROUP BY {key})
        USING ({key})
    GROUP BY {key} HAVING count(*) > 1
    """
    for table, key in (
        ("colleagues", "id_win"),
        ("past_adjustments", "employee_id"),
        ("current_adjustments", "employee_id"),
    )
)

DUPLICATE_KEY_ROWS_SQL = (
    "SELECT * FROM colleagues QUALIFY count(id_win) OVER (PARTITION BY id_win) > 1"
)

MISSING_RATES_SQL = f"WITH staff AS ({STAFF_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS employees, count(*) - count({column}) AS missing,
        missing / nullif(employees, 0) * 100 AS missing_pct
    FROM staff
    """
    for column in (
        "benefits_service_date",
        "comp_change_date",
        "first_day_of_leave",
        "company_service_date",
        "job_profile_start_date",
    )
)

DATE_GAP_SUMMARY_SQL = f"WITH staff AS ({STAFF_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, '{base_column}' AS base_column, count(gap) AS gaps, avg(gap) AS mean,
        stddev_samp(gap) AS stddev, min(gap)::INT AS min_days, quantile_cont(gap, 0.25) AS p25,
        quantile_cont(gap, 0.5) AS p50, quantile_cont(gap, 0.75) AS p75, max(gap)::INT AS max_days
    FROM (SELECT {column} - {base_column} AS gap FROM staff)
    """
    for column, base_column in (
        ("benefits_service_date", "original_hire_date"),
        ("job_profile_start_date", "original_hire_date"),
        ("comp_change_date", "termination_date"),
        ("first_day_of_leave", "termination_date"),
    )
)

TENURE_AGREEMENT_SQL = f"WITH staff AS ({STAFF_SERVICE_SQL})" + " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS employees, count(*) FILTER ({column} = tenure) AS agreeing,
        agreeing / nullif(employees, 0) * 100 AS agreement_pct
    FROM staff
    """ for column in ("time_in_position", "years_of_service"))

MISMATCH_SUMMARY_SQL = f"""
WITH answers AS (
    SELECT company_service_date IS DISTINCT FROM original_hire_date AS answer
    FROM ({STAFF_SQL}) WHERE company_service_date IS NOT NULL),
leader AS (SELECT answer, count(*) AS frequency FROM answers GROUP BY answer ORDER BY frequency DESC, answer LIMIT 1)
SELECT count(*) AS compared, count(*) FILTER (answer) AS differing, count(DISTINCT answer)::INT AS unique_answers,
    (SELECT answer FROM leader) AS top_answer, coalesce((SELECT frequency FROM leader), 0) AS top_frequency
FROM answers
"""
