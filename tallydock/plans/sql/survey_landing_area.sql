-- What lies in each folder. A log archive is selected only where no data file is.
WITH named AS (
    SELECT f.* EXCLUDE (content), d.layout,
           regexp_full_match(f.file_name, replace(d.file_pattern, '{date}', strftime(f.biz_dt, '%Y%m%d'))) AS fits
    FROM landed_files f LEFT JOIN feeds d USING (feed_id)
), marked AS (
    SELECT *, count(*) FILTER (fits AND folder = 'data') OVER (PARTITION BY feed_id, site_id, biz_dt) AS landed
    FROM named
)
SELECT feed_id, site_id, biz_dt, folder, count(*) AS files, count(*) FILTER (size_bytes = 0) AS empty,
       count(*) - count(DISTINCT file_name) AS resent,
       count(*) FILTER (fits AND (folder = 'data' OR folder = 'archive' AND layout = 'REGX' AND landed = 0)) AS selected,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM marked
GROUP BY feed_id, site_id, biz_dt, folder
