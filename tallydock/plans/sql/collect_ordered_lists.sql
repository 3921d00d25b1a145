-- Sorted aliases per field and child feeds per bundle.
SELECT 'aliases' AS list_kind, feed_id, fld_nm, array_to_string(list_sort(list_distinct(aliases)), '|') AS items,
       list_unique(aliases)::INTEGER AS item_count
FROM feed_fields WHERE list_unique(aliases) > 0
UNION ALL
SELECT 'children', parent_feed_id, NULL, string_agg(feed_id, ',' ORDER BY feed_id), count(*)::INTEGER
FROM feeds WHERE parent_feed_id IS NOT NULL GROUP BY parent_feed_id
