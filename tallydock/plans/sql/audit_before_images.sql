-- The row that each update or delete of a field found.
WITH versions AS (
    SELECT DISTINCT field_id, changed_at, change_id, op, feed_id, fld_nm, data_type, fld_len, fld_scale
    FROM field_changes
    UNION ALL
    SELECT field_id, NULL, NULL, 'put', feed_id, fld_nm, data_type, fld_len, fld_scale FROM feed_fields
)
SELECT change_id, field_id, if(op = 'put', 'update', 'delete') AS action, changed_at AS audited_at,
       lag(feed_id) OVER life AS old_feed_id, lag(fld_nm) OVER life AS old_fld_nm,
       lag(data_type) OVER life AS old_data_type, lag(fld_len) OVER life AS old_fld_len,
       lag(fld_scale) OVER life AS old_fld_scale
FROM versions
WINDOW life AS (PARTITION BY field_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY lag(op) OVER life = 'put'
