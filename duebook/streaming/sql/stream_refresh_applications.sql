-- uses: application_dataset, applicant_dataset, process_dataset
SELECT
    lapp_id, current_stage, current_status, req_amount, process_id, last_activity_dt, cc_current_outstanding,
    outbound_calling_count, dataset_timestamp, full_name, mobile_number,
    (SELECT count(*) FROM process_dataset p WHERE p.lapp_id = app.lapp_id) AS process_rows,
    (SELECT coalesce(sum(cost), 0) FROM process_dataset p WHERE p.lapp_id = app.lapp_id)::BIGINT AS bureau_cost
FROM application_dataset app JOIN applicant_dataset USING (lapp_id)
WHERE lapp_id IN (SELECT object_id FROM data_changes WHERE object_type = 'lapp')
