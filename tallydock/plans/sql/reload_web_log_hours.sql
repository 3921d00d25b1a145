-- Traffic per hour, and whether late lines made the hour load again.
WITH parsed AS (
    SELECT site_id, try_cast(folder[:10] AS DATE) AS biz_dt, folder[12:] AS hour_run,
           arrived_at >= TIMESTAMP '2024-03-01' AS late, regexp_extract(line, '" (\d{3}) ', 1) AS code,
           try_cast(regexp_extract(line, '" (\d{3}) (\d{1,12}) ', 2) AS BIGINT) AS sent
    FROM web_log_lines WHERE regexp_full_match(folder, '\d{4}-\d\d-\d\d-([01]\d|2[0-3])') AND biz_dt IS NOT NULL
)
SELECT site_id, biz_dt, hour_run, if(bool_or(late), 2, 1) AS load_no,
       if(bool_or(late), count(*) FILTER (NOT late), 0) AS replaced_rows,
       count(*) AS line_count, count(*) FILTER (code = '') AS unparsed,
       count(*) FILTER (code LIKE '5%') AS server_errors, coalesce(sum(sent), 0)::BIGINT AS bytes_total
FROM parsed
GROUP BY site_id, biz_dt, hour_run
