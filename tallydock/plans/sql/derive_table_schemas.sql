-- The column, type, offsets and rules of every registered data field.
WITH fields AS (
    SELECT *, fld_format IS NULL AND data_type IN ('N', 'S', 'P') AS is_number,
           CASE WHEN layout IN ('FXD', 'FXD2DEL')
                THEN sum(fld_len) OVER (PARTITION BY feed_id ORDER BY fld_num) END::INTEGER AS end_pos
    FROM feed_fields JOIN feeds USING (feed_id)
    WHERE feed_state != 'draft' AND rcrd_typ IN ('PK', 'FI', 'FK', 'BK')
)
SELECT field_id, feed_id, tbl_nm, fld_num,
       trim(regexp_replace(fld_nm, '[^A-Za-z0-9]+', '_', 'g'), '_') AS column_name,
       CASE WHEN fld_format IS NOT NULL THEN 'timestamp'
            WHEN is_number THEN format('decimal({},{})', least(fld_len, 38), coalesce(fld_scale, 0))
            ELSE 'string' END AS column_type,
       end_pos - fld_len AS start_pos, end_pos,
       list_filter(['clean', if(trim(default_val) != '', 'default', NULL), if(fld_format IS NULL, NULL, 'date'),
                    if(is_number, 'numeric', NULL),
                    if(is_number AND fld_scale > 0 AND implied_dec, 'implied_decimal', NULL)],
                   lambda name: name IS NOT NULL) AS rules
FROM fields
