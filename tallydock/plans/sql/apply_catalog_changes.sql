-- The field catalogue after its pending changes.
WITH last_changes AS (
    SELECT *, bool_or(op = 'delete') OVER (PARTITION BY field_id) AS was_deleted
    FROM field_changes
    QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT field_id, feed_id, rcrd_typ, fld_num, fld_nm, fld_desc, data_type, fld_len, fld_scale,
       NULL::BIGINT AS last_change_id
FROM feed_fields ANTI JOIN last_changes USING (field_id)
UNION ALL
SELECT c.field_id, c.feed_id, f.rcrd_typ, f.fld_num, c.fld_nm, f.fld_desc, c.data_type, c.fld_len, c.fld_scale,
       c.change_id
FROM last_changes c LEFT JOIN feed_fields f ON f.field_id = if(c.was_deleted, NULL, c.field_id)
WHERE c.op = 'put'
