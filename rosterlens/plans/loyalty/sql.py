"""DuckDB reference queries that enumerate every basket-scan pair to validate the Spark award results independently."""

AWARD_PAIRS_SQL = """
SELECT b.pos_trans_id, b.trans_dt, b.drvd_trans_tm, b.bskt_earn_pnt_qty, s.scan_cd, s.trans_dt AS scan_dt,
    i.cons_wallt_id, i.hse_hld_wallt_id, i.identity_num
FROM scans s JOIN baskets b USING (pos_trans_id) JOIN identities i USING (identity_id)
WHERE s.scan_cd IN ('19277', '8727')
"""

EMPLOYEE_WALLET_MAP_SQL = """
SELECT DISTINCT cons_wallt_id, hse_hld_wallt_id, identity_num, emple_id, card_num
FROM identities JOIN employee_cards ON card_num = right(identity_num, 13)
"""

# Row ids are omitted because they can be assigned in any order.
UNNUMBERED_AWARD_EXPORT_SQL = f"""
WITH sums AS (
    SELECT cons_wallt_id, hse_hld_wallt_id, identity_num, scan_cd,
        strftime(trans_dt, '%Y-%m-%d ') || drvd_trans_tm AS trans_date_time,
        sum(bskt_earn_pnt_qty)::BIGINT AS points_award
    FROM ({AWARD_PAIRS_SQL})
    WHERE DATE '2024-01-27' - trans_dt BETWEEN 0 AND 7 AND DATE '2024-01-27' - scan_dt BETWEEN 0 AND 7
    GROUP BY ALL),
holders AS (SELECT DISTINCT cons_wallt_id, emple_id, card_num FROM ({EMPLOYEE_WALLET_MAP_SQL}))
SELECT emple_id AS employee_id, NULL::VARCHAR AS empty_col_1, trans_date_time, scan_cd AS plu_number,
    scan_cd AS one_time_payment_plan, NULL::VARCHAR AS empty_col_2, NULL::VARCHAR AS empty_col_3,
    NULL::VARCHAR AS empty_col_4, NULL::VARCHAR AS empty_col_5, points_award, cons_wallt_id AS wallet_id,
    hse_hld_wallt_id, identity_num
FROM sums LEFT JOIN holders USING (cons_wallt_id)
"""

LOYALTY_DAILY_BACKFILL_SQL = f"""
SELECT run_date, scan_cd, count(*) AS awards, sum(bskt_earn_pnt_qty)::BIGINT AS points,
    count(DISTINCT cons_wallt_id) AS wallets
FROM (SELECT *, trans_dt + unnest(range(8))::INT AS run_date FROM ({AWARD_PAIRS_SQL}))
WHERE run_date - scan_dt BETWEEN 0 AND 7 AND run_date <= DATE '2024-01-27'
GROUP BY ALL
"""

EMPLOYEE_AWARD_TOTALS_SQL = f"""
SELECT emple_id AS employee_id, yr_num, pd_of_yr_num, scan_cd, count(*) AS awards,
    count(DISTINCT pos_trans_id) AS transactions, sum(bskt_earn_pnt_qty)::BIGINT AS points
FROM ({AWARD_PAIRS_SQL})
JOIN (SELECT DISTINCT cons_wallt_id, emple_id FROM ({EMPLOYEE_WALLET_MAP_SQL}) WHERE emple_id IS NOT NULL)
    USING (cons_wallt_id)
LEFT JOIN fiscal_calendar ON cal_dt = trans_dt
GROUP BY ALL
"""

LOYALTY_MATCH_AUDIT_SQL = f"""
WITH identified AS (SELECT pos_trans_id, cons_wallt_id FROM baskets JOIN identities USING (identity_id)),
held AS (SELECT cons_wallt_id FROM ({EMPLOYEE_WALLET_MAP_SQL}) WHERE emple_id IS NOT NULL),
traced AS (
    SELECT trans_dt, scan_cd, CASE
        WHEN pos_trans_id NOT IN (SELECT pos_trans_id FROM baskets) THEN 'no_basket'
        WHEN pos_trans_id NOT IN (SELECT pos_trans_id FROM identified) THEN 'no_identity'
        WHEN pos_trans_id NOT IN (SELECT pos_trans_id FROM identified WHERE cons_wallt_id IS NOT NULL) THEN 'no_wallet'
        WHEN pos_trans_id NOT IN (SELECT pos_trans_id FROM identified SEMI JOIN held USING (cons_wallt_id))
            THEN 'no_employee'
        ELSE 'matched' END AS outcome
    FROM scans WHERE scan_cd IN ('19277', '8727'))
SELECT trans_dt, scan_cd, outcome, count(*) AS scan_rows FROM traced GROUP BY ALL
"""
