-- Landed files whose whole name fits their feed's pattern; log archives only where nothing landed.
WITH matching AS (
    SELECT f.* EXCLUDE (content), d.layout
    FROM landed_files f JOIN feeds d USING (feed_id)
    WHERE regexp_full_match(f.file_name, replace(d.file_pattern, '{date}', strftime(f.biz_dt, '%Y%m%d')))
)
SELECT * EXCLUDE (layout)
FROM matching m
WHERE folder = 'data'
   OR folder = 'archive' AND layout = 'REGX' AND NOT EXISTS (
        SELECT 1 FROM matching o
        WHERE o.folder = 'data' AND (o.feed_id, o.site_id, o.biz_dt) = (m.feed_id, m.site_id, m.biz_dt))
