-- Each run's attempt number and predecessors within its load.
WITH runs AS (
    SELECT *, proc_instance_id IN (
        SELECT proc_instance_id FROM stage_log WHERE stage_id IN (214, 334, 713) AND status = 'S') AS finalized
    FROM run_log
)
SELECT proc_instance_id, (count(*) OVER earlier + 1)::INTEGER AS attempt,
       last_value(proc_instance_id) OVER earlier AS prev_run_id, last_value(status) OVER earlier AS prev_status,
       last_value(if(status = 'S', proc_instance_id, NULL) IGNORE NULLS) OVER earlier AS prev_success_id,
       last_value(if(finalized, proc_instance_id, NULL) IGNORE NULLS) OVER earlier AS prev_finalized_id
FROM runs
WINDOW earlier AS (PARTITION BY feed_id, src_sys_cd, site_id, biz_dt, hour_run
                   ORDER BY started_at NULLS FIRST, proc_instance_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
