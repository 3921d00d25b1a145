-- Stored runs against logged runs.
WITH held AS (
    SELECT site_id, biz_dt, proc_instance_id, count(*) AS n,
           proc_instance_id = max(proc_instance_id) OVER (PARTITION BY site_id, biz_dt) AS newest
    FROM ledger_postings GROUP BY site_id, biz_dt, proc_instance_id
), noted AS (
    SELECT * FROM run_log WHERE feed_id = 'ledger_postings' AND site_id IS NOT NULL
)
SELECT site_id, biz_dt, proc_instance_id, status, coalesce(n, 0) AS row_count,
       CASE WHEN n > 0 AND status IS NULL THEN 'unlogged' WHEN n > 0 AND status = 'F' THEN 'leftover'
            WHEN n > 0 AND status != 'S' THEN 'unfinished' WHEN n IS NULL AND status = 'S' THEN 'no_rows'
            ELSE 'ok' END AS finding,
       coalesce(newest, false) AS visible
FROM held FULL JOIN noted USING (site_id, biz_dt, proc_instance_id)
