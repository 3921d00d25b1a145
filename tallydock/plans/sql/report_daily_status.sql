-- File loads per business date and status.
SELECT biz_dt, count(*) FILTER (status IN ('S', 'I', 'F')) AS total_runs, count(*) FILTER (status = 'S') AS succeeded,
       count(*) FILTER (status = 'I') AS in_progress, count(*) FILTER (status = 'F') AS failed
FROM run_log
WHERE feed_id IN (SELECT feed_id FROM feeds WHERE layout IS NOT NULL)
GROUP BY biz_dt
