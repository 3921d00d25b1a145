-- Staged dates by generation, and whether their policy keeps them.
WITH settings AS (
    SELECT * FROM retention_policies WHERE tier = 'staging' AND purge_flg = 'Y'
    QUALIFY purge_id = max(purge_id) OVER (PARTITION BY feed_id, site_id)
), dates AS (
    SELECT DISTINCT feed_id, site_id, biz_dt,
           dense_rank() OVER (PARTITION BY feed_id, site_id ORDER BY biz_dt DESC)::INTEGER AS generation
    FROM run_log JOIN stage_log s USING (proc_instance_id)
    WHERE site_id IS NOT NULL AND stage_id = 212 AND s.status = 'S'
)
SELECT dates.*, retn_val IS NULL OR retn_val < 0 OR generation <= retn_val AS kept
FROM dates LEFT JOIN settings USING (feed_id, site_id)
