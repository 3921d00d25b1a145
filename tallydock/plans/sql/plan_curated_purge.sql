-- The retention decision for every curated date.
WITH settings AS (
    SELECT * FROM retention_policies WHERE tier = 'curated' AND purge_flg = 'Y'
    QUALIFY purge_id = max(purge_id) OVER (PARTITION BY feed_id, site_id)
), dates AS (
    SELECT DISTINCT feed_id, site_id, biz_dt, date_trunc('month', biz_dt) AS month_start,
           dense_rank() OVER (PARTITION BY feed_id, site_id ORDER BY biz_dt DESC) AS age
    FROM run_log JOIN stage_log s USING (proc_instance_id)
    WHERE site_id IS NOT NULL AND stage_id = 214 AND s.status = 'S'
), older AS (
    SELECT feed_id, site_id, biz_dt, count(*) OVER (PARTITION BY feed_id, site_id) AS remaining,
           dense_rank() OVER (PARTITION BY feed_id, site_id ORDER BY month_start DESC) - 1 AS months_back,
           biz_dt = max(biz_dt) OVER (PARTITION BY feed_id, site_id, month_start) AS ends_month
    FROM dates JOIN settings USING (feed_id, site_id) WHERE age > roll_val
)
SELECT feed_id, site_id, biz_dt,
       CASE WHEN tbl_type = 'TXN' AND retn_val >= 0 THEN if(age <= retn_val, 'recent', 'drop')
            WHEN (tbl_type = 'MR' AND retn_val >= 0 AND roll_val >= 0) IS NOT TRUE THEN 'no_policy'
            WHEN age <= roll_val THEN 'recent'
            WHEN remaining <= retn_val THEN 'spared'
            WHEN ends_month AND months_back BETWEEN 1 AND retn_val THEN 'month_end'
            ELSE 'drop' END AS decision
FROM dates LEFT JOIN settings USING (feed_id, site_id) LEFT JOIN older USING (feed_id, site_id, biz_dt)
