-- Each load feed's latest runs, with the stage they have reached.
WITH highest AS (
    SELECT * FROM stage_log QUALIFY stage_id = max(stage_id) OVER (PARTITION BY proc_instance_id)
)
SELECT proc_instance_id, feed_id, site_id, biz_dt, tbl_nm, r.started_at, r.status, stage_id,
       CASE WHEN stage_id IN (211, 331) THEN 'prepare' WHEN stage_id = 212 THEN 'stage'
            WHEN stage_id = 213 THEN 'standardize' WHEN stage_id = 332 THEN 'snapshot'
            WHEN stage_id = 333 THEN 'transfer' WHEN stage_id IN (214, 334) THEN 'reconcile' END AS stage_name,
       rows_input, rows_inserted
FROM run_log r JOIN feeds USING (feed_id) JOIN highest USING (proc_instance_id)
WHERE proc_type IN (21, 33)
QUALIFY rank() OVER (PARTITION BY feed_id ORDER BY r.started_at DESC NULLS LAST) = 1
