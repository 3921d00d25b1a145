-- The highest stage of every run, and how many of its stages have succeeded.
SELECT proc_instance_id, feed_id, site_id, biz_dt, stage_id, s.status AS stage_status,
       count(*) FILTER (s.status = 'S') OVER same_run AS stages_done, rows_input, rows_inserted
FROM stage_log s LEFT JOIN run_log USING (proc_instance_id)
WINDOW same_run AS (PARTITION BY proc_instance_id)
QUALIFY stage_id = max(stage_id) OVER same_run
