-- The ledger's rows per site and date, before and after retention.
WITH settings AS (
    SELECT * FROM retention_policies WHERE feed_id = 'ledger_postings' AND tier = 'curated' AND purge_flg = 'Y'
    QUALIFY purge_id = max(purge_id) OVER (PARTITION BY site_id)
), dates AS (
    SELECT site_id, biz_dt, count(*) AS rows_before, date_trunc('month', biz_dt) AS month_start,
           row_number() OVER (PARTITION BY site_id ORDER BY biz_dt DESC) AS age
    FROM ledger_postings GROUP BY site_id, biz_dt
), older AS (
    SELECT site_id, biz_dt, count(*) OVER (PARTITION BY site_id) AS remaining,
           dense_rank() OVER (PARTITION BY site_id ORDER BY month_start DESC) - 1 AS months_back,
           biz_dt = max(biz_dt) OVER (PARTITION BY site_id, month_start) AS ends_month
    FROM dates JOIN settings USING (site_id) WHERE age > roll_val
)
SELECT site_id, biz_dt,
       CASE WHEN tbl_type = 'TXN' AND retn_val >= 0 THEN age <= retn_val
            WHEN tbl_type = 'MR' AND retn_val >= 0 AND roll_val >= 0
            THEN age <= roll_val OR remaining <= retn_val OR ends_month AND months_back BETWEEN 1 AND retn_val
            ELSE true END AS kept,
       rows_before, if(kept, rows_before, 0) AS rows_after
FROM dates LEFT JOIN settings USING (site_id) LEFT JOIN older USING (site_id, biz_dt)
