-- What a new run of each file load would do.
WITH last_runs AS (
    SELECT * FROM run_log WHERE feed_id IN (SELECT feed_id FROM feeds WHERE proc_type = 21)
    QUALIFY row_number() OVER (PARTITION BY feed_id, src_sys_cd, site_id, biz_dt, hour_run
                               ORDER BY started_at DESC NULLS LAST, proc_instance_id DESC) = 1
), finished AS (
    SELECT proc_instance_id, list(stage_id) AS stages FROM stage_log WHERE status = 'S' GROUP BY proc_instance_id
)
SELECT proc_instance_id AS last_run_id, feed_id, src_sys_cd, site_id, biz_dt, hour_run,
       CASE status WHEN 'I' THEN 'blocked' WHEN 'S' THEN 'rerun' ELSE 'resume' END AS action,
       list_filter([211, 212, 213, 214],
                   lambda id: status = 'S' OR status != 'I' AND NOT list_contains(coalesce(stages, []), id)) AS stages_to_run
FROM last_runs LEFT JOIN finished USING (proc_instance_id)
