-- Whether the restricted views show each field of each site in clear or masked.
WITH listed AS (
    SELECT f.field_id, d.sites, d.src_sys_cd, d.tbl_nm, f.fld_nm, f.fld_num,
           coalesce((SELECT list(p.policy) FROM field_policies p
                     WHERE p.src_sys_cd = d.src_sys_cd AND lower(p.tbl_nm) = lower(d.tbl_nm)
                       AND lower(p.fld_nm) = lower(f.fld_nm)), []) AS policies
    FROM feed_fields f JOIN feeds d USING (feed_id)
    WHERE d.feed_state != 'draft' AND f.rcrd_typ IN ('PK', 'FI', 'FK', 'BK')
)
SELECT field_id, unnest(list_distinct(sites)) AS site_id, src_sys_cd, tbl_nm, fld_nm, fld_num,
       if(list_contains(policies, 'sensitive'), 'masked', 'clear') AS treatment
FROM listed
WHERE NOT list_has_any(policies, ['denied', 'suppressed'])
