-- The newest runs per scope, under the sample policies: names, ids and value times masked.
WITH newest AS (
    SELECT * FROM ledger_postings
    QUALIFY proc_instance_id = max(proc_instance_id) OVER (PARTITION BY site_id, biz_dt)
)
SELECT unnest(CASE WHEN site_id = 'ID' THEN ['id'] WHEN site_id IN ('MY', 'TH', 'CN') THEN ['gd', lower(site_id)]
                   ELSE ['gd', 'so'] END) AS scope,
       posting_id, account_no, NULL::VARCHAR AS holder_name, NULL::VARCHAR AS national_id, amount, currency,
       NULL::VARCHAR AS value_ts, reversal_flg, narrative, proc_instance_id, proc_ts, site_id, biz_dt
FROM newest
