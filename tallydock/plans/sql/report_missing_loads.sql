-- Loads that are due by the calendar and have not succeeded.
WITH due AS (
    SELECT f.feed_id, c.site_id, c.curr_biz_dt AS due_dt
    FROM feeds f JOIN business_calendar c USING (src_sys_cd, freq_cd)
    WHERE f.feed_state = 'active' AND list_contains(f.sites, c.site_id) AND c.proc_flg = 'Y'
      AND c.curr_biz_dt IS NOT NULL AND list_contains(c.holidays, c.curr_biz_dt) IS NOT TRUE
)
SELECT feed_id, site_id, due_dt,
       CASE WHEN count(*) FILTER (biz_dt = due_dt) = 0 THEN 'not_started'
            WHEN bool_or(biz_dt = due_dt AND status = 'I') THEN 'in_progress' ELSE 'failed' END AS state,
       count(*) FILTER (biz_dt = due_dt) AS attempts,
       max(biz_dt) FILTER (biz_dt < due_dt AND status = 'S') AS last_good_dt
FROM due LEFT JOIN run_log USING (feed_id, site_id)
GROUP BY feed_id, site_id, due_dt
HAVING count(*) FILTER (biz_dt = due_dt AND status = 'S') = 0
