-- Each run's effective date. The expressions of the sample catalogue are spelled out.
SELECT proc_instance_id, feed_id, biz_dt,
       CASE coalesce(trim(biz_dt_expr), '')
            WHEN '' THEN coalesce(biz_dt_const, biz_dt)
            WHEN 'date_add(biz_dt, -1)' THEN biz_dt - 1
            WHEN 'last_day(biz_dt)' THEN last_day(biz_dt)
            WHEN 'add_months(biz_dt, -3)' THEN (biz_dt - INTERVAL 3 MONTH)::DATE
            WHEN 'last_day(add_months(biz_dt, -1))' THEN last_day(biz_dt - INTERVAL 1 MONTH) END AS effective_dt,
       CASE WHEN trim(biz_dt_expr) != '' THEN 'expression' WHEN biz_dt_const IS NOT NULL THEN 'constant'
            ELSE 'run' END AS basis
FROM run_log LEFT JOIN feeds USING (feed_id)
