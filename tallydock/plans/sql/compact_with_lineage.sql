-- Every run keeps its rows. Those that share a site and date lie in one run, named after the last of them.
SELECT site_id, biz_dt, proc_instance_id,
       max(proc_instance_id) OVER same_day || CASE WHEN count(*) OVER same_day > 1 THEN '.c' ELSE '' END AS stored_as,
       count(*) AS row_count,
       proc_instance_id = max(proc_instance_id) OVER same_day AS visible
FROM ledger_postings
GROUP BY site_id, biz_dt, proc_instance_id
WINDOW same_day AS (PARTITION BY site_id, biz_dt)
