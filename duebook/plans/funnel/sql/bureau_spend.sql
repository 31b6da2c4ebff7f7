WITH pulls AS (
    SELECT *, lower(rtrim(process_type, ' ')) AS vendor, coalesce(rtrim(lapp_id, ' '), '') = '' AS is_external
    FROM process_turnaround
    WHERE vendor IN ('cibil', 'crif')
    QUALIFY id = min(id) OVER (PARTITION BY lapp_id, process_id, vendor)
)
SELECT
    strftime(process_dt, '%Y%m') AS obs_month, vendor,
    count(*) AS pulls,
    count(*) FILTER (is_external) AS external_pulls,
    count(*) FILTER (NOT is_external AND process_dt <= earlier + INTERVAL 720 HOURS) AS repeat_pulls,
    count(*) * if(vendor = 'cibil', 49, 22) AS cost
FROM (
    SELECT *, lag(process_dt) OVER (PARTITION BY lapp_id, vendor ORDER BY process_dt, id) AS earlier
    FROM pulls
    WHERE process_dt IS NOT NULL
)
GROUP BY obs_month, vendor
