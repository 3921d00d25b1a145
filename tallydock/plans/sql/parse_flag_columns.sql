-- Reversal flags as booleans; an unknown spelling is null and not valid.
SELECT posting_id, proc_instance_id, reversal_flg,
       CASE WHEN lower(reversal_flg) IN ('y', 'true', '1') THEN true
            WHEN lower(reversal_flg) IN ('n', 'false', '0') THEN false
            WHEN regexp_full_match(coalesce(reversal_flg, ''), '\s*') THEN false END AS reversed,
       reversed IS NOT NULL AS valid
FROM ledger_postings
