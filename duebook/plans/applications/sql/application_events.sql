SELECT
    *,
    lower(rtrim(process_type, ' ')) AS kind,
    lower(rtrim(process_stage, ' ')) AS stage,
    lower(rtrim(process_status, ' ')) AS status
FROM process_turnaround
WHERE rtrim(lapp_id, ' ') <> ''
