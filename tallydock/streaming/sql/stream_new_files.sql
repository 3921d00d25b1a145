-- Every line of a data file, with the characters that stand for a space replaced and counted.
SELECT file_id, line_no, feed_id, site_id, biz_dt,
       regexp_replace(line, '[\x00\x0D\x0E\x0F\x{85}\x{A0}]', ' ', 'g') AS cleaned,
       len(regexp_extract_all(line, '[\x00\x0D\x0E\x0F\x{85}\x{A0}]'))::INTEGER AS replaced
FROM landed_lines JOIN landed_files USING (file_id)
WHERE folder = 'data'
