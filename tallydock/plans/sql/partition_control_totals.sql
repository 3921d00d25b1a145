-- Row counts and exact totals of every site, date and run.
WITH fees AS (
    SELECT *, regexp_replace(fee_txt, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS fee_text,
           CASE WHEN regexp_full_match(fee_text, '[+-]?(\d{1,16}(\.\d*)?|\.\d+)')
                THEN round(try_cast(fee_text AS DECIMAL(38, 20)), 2) END AS fee
    FROM ledger_postings
)
SELECT site_id, biz_dt, proc_instance_id, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY site_id, biz_dt) - count(*))::BIGINT AS other_run_rows,
       coalesce(sum(amount), 0)::DECIMAL(38, 3) AS amount_total,
       coalesce(sum(fee), 0)::DECIMAL(38, 2) AS fee_total,
       count(*) FILTER (fee_text != '' AND fee IS NULL) AS bad_fees
FROM fees
GROUP BY site_id, biz_dt, proc_instance_id
