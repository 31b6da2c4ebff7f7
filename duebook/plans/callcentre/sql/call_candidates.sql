-- uses: contacts
SELECT object_type, object_id, mobile_number, a[object_type || '/*/turnaround_end'].moment AS last_activity
FROM contacts ANTI JOIN callcenter_queue USING (object_type, object_id)
WHERE flag.word = 'initiated' AND is_valid AND last_activity >= DATE '2021-12-01'
    AND CASE object_type
        WHEN 'lapp' THEN
            lapp_stage IN ('incomplete-application', 'channel-app')
            AND a['lapp/*/lapp_status'].word <> 'no-offers'
            AND last_activity <= TIMESTAMP '2021-12-31 17:29:00'
        ELSE
            a['lead/*/lead_stage'].word = 'lead'
            AND NOT EXISTS (
                FROM contacts app WHERE app.object_type = 'lapp' AND app.a['lapp/*/lead_id'].text = contacts.object_id)
    END
