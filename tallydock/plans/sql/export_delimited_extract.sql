-- The exported text of each posting valued on its own date, with its extract's count and total.
SELECT site_id, biz_dt,
       concat(posting_id, '|', '"' || replace(account_no, '"', '""') || '"', '|', amount, '|',
              '"' || replace(currency, '"', '""') || '"', '|', strftime(value_ts, '%Y-%m-%d %H:%M:%S'), '|',
              '"' || replace(narrative, '"', '""') || '"') AS record,
       count(*) OVER same_extract AS control_rows,
       coalesce(sum(amount) OVER same_extract, 0)::DECIMAL(38, 3) AS control_total
FROM ledger_postings
WHERE value_ts::DATE = biz_dt
WINDOW same_extract AS (PARTITION BY site_id, biz_dt)
