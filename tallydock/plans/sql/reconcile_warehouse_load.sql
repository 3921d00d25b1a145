-- What a table keyed by posting takes of each newest run, and whether that reconciles.
WITH snapshots AS (
    SELECT * FROM ledger_postings
    QUALIFY proc_instance_id = max(proc_instance_id) OVER (PARTITION BY site_id, biz_dt)
), ranked AS (
    SELECT *, CASE WHEN posting_id IS NOT NULL THEN
        row_number() OVER (PARTITION BY site_id, biz_dt, posting_id ORDER BY amount DESC NULLS LAST) END AS place
    FROM snapshots
), figures AS (
    SELECT site_id, biz_dt, count(*) AS source_rows, count(*) FILTER (place = 1) AS target_rows,
           count(*) FILTER (place IS NULL) AS rows_et, count(*) FILTER (place > 1) AS rows_uv,
           coalesce(sum(amount), 0)::DECIMAL(38, 3) AS source_total,
           coalesce(sum(amount) FILTER (place = 1), 0)::DECIMAL(38, 3) AS target_total,
           (SELECT coalesce(err_threshold, 0) FROM feeds WHERE feed_id = 'ledger_postings') AS allowed
    FROM ranked GROUP BY site_id, biz_dt
)
SELECT * EXCLUDE (allowed), target_rows = source_rows AS counts_agree,
       CASE WHEN rows_et + rows_uv > if(allowed < 1, allowed * source_rows, allowed) THEN 'threshold'
            WHEN source_total != target_total THEN 'total' ELSE 'ok' END AS status
FROM figures
