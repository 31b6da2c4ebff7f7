-- uses: contacts, call_routing
SELECT
    object_type, object_id, flag.text AS old_value,
    CASE
        WHEN flag.word <> 'closed' AND lapp_stage NOT IN ('incomplete-application', 'channel-app') THEN 'closed'
        WHEN EXISTS (FROM call_routing r
                     WHERE r.object_type = c.object_type AND r.object_id = c.object_id AND action = 'enqueue')
                         THEN 'open'
        WHEN EXISTS (FROM call_routing r
                     WHERE r.object_type = c.object_type AND r.mobile_number = c.mobile_number AND action = 'discard')
            THEN 'closed'
        ELSE flag.text
    END AS new_value
FROM contacts c
WHERE flag IS NOT NULL
