-- The lines of hourly folders, parsed with the patterns of the sample catalogue.
SELECT site_id, try_cast(folder[:10] AS DATE) AS biz_dt, folder[12:] AS hour_run, file_name, line_no,
       regexp_extract(line, '^(\d{1,3}(?:\.\d{1,3}){3}) ', 1) AS client_ip,
       regexp_extract(line, ' - (u\d+) \[', 1, 'i') AS user_ref,
       regexp_extract(line, '\[([^\]]+)\]', 1) AS request_ts,
       regexp_extract(line, '"(GET|POST|PUT|HEAD) ', 1, 'i') AS http_method,
       regexp_extract(line, '"(GET|POST|PUT|HEAD) ([^ ?"]+)', 2, 'i') AS url_path,
       regexp_extract(line, '" (\d{3}) ', 1) AS http_status,
       regexp_extract(line, '" (\d{3}) (\d{1,12}) ', 2) AS bytes_sent,
       regexp_extract(line, '"([^"]*)"$', 1) AS agent
FROM web_log_lines
WHERE regexp_full_match(folder, '\d{4}-\d\d-\d\d-([01]\d|2[0-3])') AND biz_dt IS NOT NULL
