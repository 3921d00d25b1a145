-- Failed file loads, numbered by date and file.
SELECT row_number() OVER (ORDER BY biz_dt, f.file_nm NULLS LAST, proc_instance_id) AS position,
       proc_instance_id, biz_dt, site_id, feed_id, f.file_nm,
       lower(strftime(started_at, '%d-%b-%Y %H:%M:%S')) AS start_time,
       lower(strftime(ended_at, '%d-%b-%Y %H:%M:%S')) AS end_time, error_txt AS failure_reason
FROM run_log JOIN feeds f USING (feed_id)
WHERE status = 'F' AND layout IS NOT NULL
