-- Each site and date at which failed runs left rows: what goes, what stays, and the run that views then show.
WITH failed AS (
    SELECT site_id, biz_dt, proc_instance_id, true AS goes
    FROM run_log WHERE feed_id = 'ledger_postings' AND status = 'F'
)
SELECT site_id, biz_dt,
       count(DISTINCT proc_instance_id) FILTER (goes) AS runs_withdrawn, count(goes) AS rows_withdrawn,
       count(*) FILTER (goes IS NULL) AS rows_left, max(proc_instance_id) FILTER (goes IS NULL) AS visible_run
FROM ledger_postings LEFT JOIN failed USING (site_id, biz_dt, proc_instance_id)
GROUP BY site_id, biz_dt
HAVING count(goes) > 0
