-- uses: application_events
SELECT
    lapp_id, process_stage, process_status, process_dt AS changed_at,
    count(*) OVER (PARTITION BY lapp_id) AS status_changes,
    greatest(date_sub('minute', process_dt, TIMESTAMP '2021-12-31 18:00:00'), 0) AS idle_minutes
FROM application_events
WHERE kind = 'lapp_status_change' AND process_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lapp_id ORDER BY process_dt DESC, id DESC) = 1
