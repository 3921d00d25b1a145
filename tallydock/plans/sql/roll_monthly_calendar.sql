-- The calendar after one monthly roll on 2024-03-31.
SELECT * EXCLUDE (holidays) FROM business_calendar WHERE freq_cd != 'M'
UNION ALL
SELECT m.src_sys_cd, m.site_id, m.freq_cd, m.curr_biz_dt,
       if(d.freq_cd IS NULL, DATE '2024-03-31', d.curr_biz_dt), NULL, m.proc_flg
FROM business_calendar m
LEFT JOIN business_calendar d ON d.src_sys_cd = m.src_sys_cd AND d.site_id = m.site_id AND d.freq_cd = 'D'
WHERE m.freq_cd = 'M'
