SELECT
    lapp_id, process_id, lower(rtrim(process_type, ' ')) AS vendor, updated_by, process_dt,
    if(vendor = 'cibil', 49, 22) AS cost
FROM process_turnaround
WHERE vendor IN ('cibil', 'crif')
QUALIFY id = min(id) OVER (PARTITION BY lapp_id, process_id, vendor)
