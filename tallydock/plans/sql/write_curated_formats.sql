-- The ledger's figures per site, which every stored copy must reproduce.
SELECT unnest(['parquet_snappy', 'orc_zlib', 'text_gzip', 'sequence_bzip2']) AS storage, site_id,
       count(*) AS row_count, count(DISTINCT biz_dt) AS biz_dates, count(DISTINCT proc_instance_id) AS runs,
       coalesce(sum(amount), 0)::DECIMAL(38, 3) AS amount_total,
       count(*) FILTER (narrative IS NULL) AS null_narratives,
       coalesce(sum(length(narrative)), 0)::BIGINT AS narrative_chars
FROM ledger_postings
GROUP BY site_id
