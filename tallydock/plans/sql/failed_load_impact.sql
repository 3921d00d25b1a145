-- The feeds downstream of each failure that no later run has repaired.
WITH RECURSIVE links AS (
    SELECT a.feed_id AS upstream, b.feed_id AS downstream
    FROM feeds a JOIN feeds b ON list_contains(list_transform(b.source_tbls, lambda name: lower(name)), lower(a.tbl_nm))
    WHERE a.feed_state != 'draft' AND b.feed_state != 'draft'
), chains AS (
    SELECT upstream, downstream, 1 AS hops FROM links
    UNION
    SELECT c.upstream, l.downstream, c.hops + 1
    FROM chains c JOIN links l ON l.upstream = c.downstream
    WHERE c.hops < (SELECT count(*) FROM feeds)
), last_runs AS (
    SELECT * FROM run_log WHERE site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, site_id, biz_dt
                               ORDER BY started_at DESC NULLS LAST, proc_instance_id DESC) = 1
)
SELECT feed_id, site_id, biz_dt, downstream AS affected_feed_id, min(hops) AS hops
FROM last_runs JOIN chains ON upstream = feed_id
WHERE status = 'F' AND downstream != feed_id
GROUP BY feed_id, site_id, biz_dt, downstream
