-- The calendar after one advance on 2024-04-01.
SELECT * EXCLUDE (holidays) FROM business_calendar WHERE freq_cd NOT IN ('D', 'M', 'Q', 'Y')
UNION ALL
SELECT src_sys_cd, site_id, freq_cd, curr_biz_dt, next_biz_dt, next_biz_dt + 1,
       if(list_contains(holidays, next_biz_dt), 'N', 'Y')
FROM business_calendar WHERE freq_cd = 'D'
UNION ALL
SELECT src_sys_cd, site_id, freq_cd, curr_biz_dt, DATE '2024-04-01', NULL, proc_flg
FROM business_calendar WHERE freq_cd IN ('M', 'Q', 'Y')
