-- The calendar after one daily roll.
WITH rolled AS (
    SELECT * REPLACE (if(freq_cd = 'D', curr_biz_dt, prev_biz_dt) AS prev_biz_dt,
                      curr_biz_dt + (freq_cd = 'D')::INTEGER AS curr_biz_dt,
                      next_biz_dt + (freq_cd = 'D')::INTEGER AS next_biz_dt)
    FROM business_calendar
)
SELECT * EXCLUDE (holidays) REPLACE (if(list_contains(holidays, curr_biz_dt), 'N', 'Y') AS proc_flg)
FROM rolled
