-- Landed dates by generation, of which seven are kept unless a setting says otherwise.
WITH settings AS (
    SELECT * FROM landing_policies WHERE purge_flg = 'Y'
    QUALIFY purge_id = max(purge_id) OVER (PARTITION BY feed_id, site_id)
), dates AS (
    SELECT feed_id, site_id, biz_dt, count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
           row_number() OVER (PARTITION BY feed_id, site_id ORDER BY biz_dt DESC)::INTEGER AS generation
    FROM landed_files GROUP BY feed_id, site_id, biz_dt
)
SELECT dates.*, coalesce(retn_val, 7) < 0 OR generation <= coalesce(retn_val, 7) AS kept
FROM dates LEFT JOIN settings USING (feed_id, site_id)
