"""Batch DuckDB reference queries that independently verify the final output of the incremental Spark jobs."""

from rosterlens.plans.attrition.sql import CURRENT_LEVELS_SQL, P_TERMINATE_SQL
from rosterlens.plans.headcount.sql import CODED_TIME_ENTRIES_SQL
from rosterlens.plans.loyalty.sql import AWARD_PAIRS_SQL

LATEST_DEPARTMENT_SQL = f"""
SELECT emple_id, department_code, appl_dt, count(*) AS entries
FROM ({CODED_TIME_ENTRIES_SQL})
JOIN (SELECT emple_id, max(appl_dt) AS appl_dt FROM timekeeping GROUP BY emple_id) USING (emple_id, appl_dt)
GROUP BY ALL
"""

DAILY_AWARD_POINTS_SQL = f"""
SELECT cons_wallt_id AS wallet_id, trans_dt, scan_cd, count(*) AS awards, sum(bskt_earn_pnt_qty)::BIGINT AS points
FROM ({AWARD_PAIRS_SQL}) WHERE abs(trans_dt - scan_dt) <= 7
GROUP BY ALL
"""

# Requires the attrition_model table.
SCORED_ROWS_SQL = f"""
SELECT *, if(p_terminate > 0.5, 1, 0) AS predicted
FROM (SELECT row_no, employee_id, {P_TERMINATE_SQL} AS p_terminate FROM ({CURRENT_LEVELS_SQL}))
"""
