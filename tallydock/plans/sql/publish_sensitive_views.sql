-- All runs per scope, under the sample policies: authorisation codes and fees left out.
SELECT unnest(CASE WHEN site_id = 'ID' THEN ['id'] WHEN site_id IN ('MY', 'TH', 'CN') THEN ['gd', lower(site_id)]
                   ELSE ['gd', 'so'] END) AS scope,
       * EXCLUDE (auth_code, fee_txt)
FROM ledger_postings
