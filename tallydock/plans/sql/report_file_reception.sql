-- Each file feed's latest runs, with the counts of their highest stage.
WITH highest AS (
    SELECT * FROM stage_log QUALIFY stage_id = max(stage_id) OVER (PARTITION BY proc_instance_id)
)
SELECT proc_instance_id, feed_id, site_id, biz_dt, r.src_sys_cd, freq_cd, file_type, r.file_nm,
       r.started_at AS arrived_at, rows_input, rows_inserted
FROM run_log r JOIN feeds USING (feed_id) JOIN highest USING (proc_instance_id)
WHERE layout IS NOT NULL
QUALIFY rank() OVER (PARTITION BY feed_id ORDER BY r.started_at DESC NULLS LAST) = 1
