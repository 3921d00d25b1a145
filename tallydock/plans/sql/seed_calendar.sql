-- The calendar after seeding on 2024-04-01.
WITH needed AS (
    SELECT src_sys_cd, unnest(list_distinct(sites)) AS site_id, freq_cd, feed_state
    FROM feeds WHERE feed_state != 'draft' AND src_sys_cd IS NOT NULL
)
SELECT * EXCLUDE (holidays), false AS inserted FROM business_calendar
UNION ALL
SELECT src_sys_cd, site_id, freq_cd, DATE '2024-03-31', DATE '2024-04-01', DATE '2024-04-02',
       if(bool_or(feed_state = 'active'), 'Y', 'N'), true
FROM needed ANTI JOIN business_calendar USING (src_sys_cd, site_id, freq_cd)
GROUP BY src_sys_cd, site_id, freq_cd
