-- Traffic per site and day, over every folder that starts with the date.
WITH parsed AS (
    SELECT *, try_cast(folder[:10] AS DATE) AS biz_dt, regexp_extract(line, '" (\d{3}) ', 1) AS code,
           try_cast(regexp_extract(line, '" (\d{3}) (\d{1,12}) ', 2) AS BIGINT) AS sent
    FROM web_log_lines WHERE regexp_matches(folder, '^\d{4}-\d\d-\d\d') AND biz_dt IS NOT NULL
)
SELECT site_id, biz_dt, count(DISTINCT folder) AS folders, count(DISTINCT (folder, file_name)) AS files,
       count(*) AS line_count, count(*) FILTER (code = '') AS unparsed,
       count(*) FILTER (code LIKE '5%') AS server_errors, coalesce(sum(sent), 0)::BIGINT AS bytes_total
FROM parsed
GROUP BY site_id, biz_dt
