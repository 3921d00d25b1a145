-- Sensitive entries that match no catalogued table and field exactly.
SELECT tbl_nm, fld_nm, count(*) AS entries
FROM field_policies p
WHERE policy = 'sensitive' AND NOT EXISTS (
    SELECT 1 FROM feeds d JOIN feed_fields f USING (feed_id)
    WHERE d.feed_state != 'draft' AND d.tbl_nm = p.tbl_nm AND f.fld_nm = p.fld_nm)
GROUP BY tbl_nm, fld_nm
