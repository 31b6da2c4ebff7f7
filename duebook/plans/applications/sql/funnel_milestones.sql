-- uses: application_events
SELECT *
FROM (
    SELECT lapp_id, min(process_dt) AS first_activity_dt, max(process_dt) AS last_activity_dt
    FROM application_events
    GROUP BY ALL
)
LEFT JOIN (
    SELECT
        lapp_id,
        arg_min_null(process_dt, id) FILTER (status = 'rate-checked') AS rate_checked_dt,
        arg_min_null(process_dt, id) FILTER (stage = 'incomplete-application' AND status = 'availed-offer')
            AS offer_availed_dt,
        arg_min_null(process_dt, id) FILTER (stage = 'incomplete-application' AND status = 'docs-uploaded')
            AS doc_uploaded_dt,
        arg_min_null(process_dt, id) FILTER (status = 'form-completed') AS form_completed_dt,
        arg_min_null(process_dt, id) FILTER (stage = 'credit-appraisal') AS orig_login_dt,
        arg_min_null(process_dt, id) FILTER (stage = 'credit-decision') AS decision_init_dt,
        arg_min_null(process_dt, id) FILTER (status = 'credit-documentation-initiated') AS decision_completion_time,
        arg_min_null(process_dt, id) FILTER (stage = 'cpv') AS ops_init_dt,
        arg_min_null(process_dt, id) FILTER (status = 'waiting-for-documentation') AS documentation_init_time,
        arg_min_null(process_dt, id) FILTER (stage = 'credit-approval') AS approval_init_dt,
        arg_min_null(process_dt, id) FILTER (status = 'active') AS approval_done_dt,
        arg_min_null(process_dt, id) FILTER (stage = 'rejected') AS rejected_dt,
        arg_min_null(updated_by, id) FILTER (stage = 'rejected') AS rejected_by
    FROM application_events
    WHERE kind = 'lapp_status_change'
    GROUP BY lapp_id
) USING (lapp_id)
