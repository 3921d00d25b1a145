-- Everything in the field catalogue that registration would refuse.
WITH fields AS (
    SELECT *, CASE WHEN rcrd_typ IN ('PK', 'FI', 'FK', 'BK')
                   THEN lower(trim(regexp_replace(fld_nm, '[^A-Za-z0-9]+', '_', 'g'), '_')) END AS column_key
    FROM feed_fields
), per_feed AS (
    SELECT feed_id, list(rcrd_typ) AS kinds, list(rcrd_typ || ':' || fld_nm) AS labels,
           bool_or(fld_nm = 'Hashsum') AND count(*) FILTER (is_total) = 0 AS lacks_total,
           count(*) FILTER (data_type = 'F') AS file_fields
    FROM fields GROUP BY feed_id
), findings AS (
    SELECT feed_id, field_id, unnest([
        if(regexp_full_match(fld_nm, '[\x00-\x20]*'), 'empty_name', NULL),
        if(data_type NOT IN ('A', 'O', 'N', 'S', 'P', 'D', 'T', 'F'), 'unknown_type', NULL),
        if(fld_len < 1, 'bad_length', NULL),
        if(data_type IN ('D', 'T') AND fld_format IS NULL
           OR NOT regexp_full_match(fld_format, '(yy|MMM?|dd|DDD|HH|hh|a|mm|ss|SS|\PL)*'), 'bad_format', NULL),
        if(EXISTS (SELECT 1 FROM fields e WHERE e.field_id < f.field_id AND e.feed_id = f.feed_id
                   AND e.rcrd_typ = f.rcrd_typ AND e.fld_nm = f.fld_nm), 'duplicate_name', NULL),
        if(EXISTS (SELECT 1 FROM fields e WHERE e.field_id < f.field_id AND e.feed_id = f.feed_id
                   AND e.column_key = f.column_key AND e.fld_nm != f.fld_nm), 'name_collision', NULL)]) AS violation
    FROM fields f
    UNION ALL
    SELECT feed_id, NULL, unnest([
        if(lacks_total, 'no_total_field', NULL),
        if('HR' IN kinds AND 'FR' NOT IN kinds, 'header_without_trailer', NULL),
        if('FR' IN kinds AND 'HR' NOT IN kinds, 'trailer_without_header', NULL),
        if(file_fields > 10, 'too_many_file_refs', NULL),
        if(list_has_all(kinds, ['HR', 'FR'])
           AND NOT (list_has_all(labels, ['HR:Record Type', 'FR:Record Type', 'HR:Business date'])
                    AND list_has_any(labels, ['HR:Record count', 'FR:Record count']))
           OR 'C' IN kinds AND NOT list_has_all(labels, ['C:Base File', 'C:Business date', 'C:Record count']),
           'missing_control_field', NULL)])
    FROM per_feed
)
SELECT * FROM findings WHERE violation IS NOT NULL
