-- uses: live_applications, application_text_fields, application_typed_fields, funnel_milestones
-- uses: verification_steps, bureau_exposure
-- The application table as it is written.
SELECT
    * EXCLUDE (a),
    if(a['lapp/*/lapp_stage'].word = 'rejected', a['lapp/*/lapp_status_label'].filled[:100], NULL) AS rejected_reason,
    coalesce(a['lapp/*/is_archived'].text, 'no') AS is_archived,
    (SELECT max(stamp) FROM lapp_meta WHERE object_id = lapp_id) AS dataset_timestamp
FROM live_applications
JOIN application_text_fields USING (lapp_id)
JOIN application_typed_fields USING (lapp_id)
JOIN verification_steps USING (lapp_id)
LEFT JOIN funnel_milestones USING (lapp_id)
LEFT JOIN bureau_exposure USING (lapp_id)
LEFT JOIN (
    SELECT
        object_id AS lapp_id, email_count AS outbound_email_count, sms_count AS outbound_sms_count,
        calling_count AS outbound_calling_count, calling_start_date AS outbound_calling_start_dt,
        calling_end_date AS outbound_calling_end_dt
    FROM callcenter_queue
    WHERE object_type = 'lapp'
) USING (lapp_id)
