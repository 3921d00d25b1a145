-- The date whose data each site, day and empty-date policy would load.
WITH snapshots AS (
    SELECT site_id, biz_dt, count(*) AS n FROM ledger_postings GROUP BY site_id, biz_dt, proc_instance_id
    QUALIFY proc_instance_id = max(proc_instance_id) OVER (PARTITION BY site_id, biz_dt)
), site_list AS (
    SELECT unnest(list_distinct(sites)) AS site_id FROM feeds WHERE feed_id = 'ledger_postings'
), site_days AS (
    SELECT site_id, unnest(generate_series(DATE '2023-10-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS requested_dt
    FROM site_list
), requests AS (
    SELECT d.*, s.biz_dt, s.n, unnest(['NORMAL', 'FAIL', 'SKIP', 'PREVIOUS', 'PREVIOUS_THEN_FAIL']) AS policy
    FROM site_days d ASOF LEFT JOIN snapshots s ON d.site_id = s.site_id AND d.requested_dt >= s.biz_dt
), decided AS (
    SELECT *, biz_dt = requested_dt OR biz_dt IS NOT NULL AND policy LIKE 'PREVIOUS%' AS loads FROM requests
)
SELECT site_id, requested_dt, policy,
       CASE WHEN loads THEN 'load' WHEN policy = 'NORMAL' THEN 'empty_target'
            WHEN policy LIKE '%FAIL' THEN 'fail' ELSE 'skip' END AS action,
       CASE WHEN loads THEN biz_dt END AS source_biz_dt, if(loads, n, 0) AS row_count
FROM decided
