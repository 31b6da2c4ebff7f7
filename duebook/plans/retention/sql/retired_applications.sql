-- uses: live_applications, application_typed_fields, packed_objects
SELECT
    lapp_id, lapp_datetime::DATE AS lapp_date, stamp, a['lapp/*/lapp_stage'].word AS lapp_stage,
    items AS lapp_meta, item_count
FROM live_applications
JOIN application_typed_fields USING (lapp_id)
JOIN (SELECT lapp_id, max(process_dt) AS last_active FROM process_turnaround GROUP BY ALL) USING (lapp_id)
JOIN packed_objects ON store = 'lapp' AND object_id = lapp_id
WHERE coalesce(a['lapp/*/is_archived'].word, 'no') = 'no'
    AND lapp_datetime IS NOT NULL AND last_active IS NOT NULL
    AND greatest(lapp_datetime, last_active)::DATE <= CASE
        WHEN lapp_stage = 'rejected' THEN DATE '2021-08-31'
        WHEN lapp_stage = 'junk' THEN DATE '2021-12-26'
        WHEN lapp_stage = 'incomplete-application' AND a['lapp/*/lapp_status'].word IN ('your-needs', 'no-offers')
            THEN DATE '2021-12-16'
    END
