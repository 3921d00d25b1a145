-- The rows of each site's and date's newest run.
SELECT site_id, biz_dt, proc_instance_id, posting_id, account_no, amount, currency, value_ts
FROM ledger_postings
QUALIFY proc_instance_id = max(proc_instance_id) OVER (PARTITION BY site_id, biz_dt)
