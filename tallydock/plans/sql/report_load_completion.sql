-- Every file load with the time and counts of its final stage.
WITH finals AS (
    SELECT * FROM stage_log WHERE stage_id IN (214, 334, 713)
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY proc_instance_id)
)
SELECT proc_instance_id, site_id, r.src_sys_cd, f.file_nm, tbl_nm, biz_dt, r.status,
       lower(strftime(r.started_at, '%d-%b-%Y %H:%M:%S')) AS arrival_time,
       if(r.status = 'F', '-', lower(strftime(s.ended_at, '%d-%b-%Y %H:%M:%S'))) AS load_time,
       if(r.status = 'F', 0, rows_input) AS rows_input, if(r.status = 'F', 0, rows_inserted) AS rows_inserted
FROM run_log r JOIN feeds f USING (feed_id) LEFT JOIN finals s USING (proc_instance_id)
WHERE layout IS NOT NULL
