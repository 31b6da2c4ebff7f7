-- uses: application_events
WITH changes AS (SELECT * FROM application_events WHERE kind = 'lapp_status_change' AND process_dt IS NOT NULL),
stages AS (
    SELECT lapp_id, stage, process_name, arg_min(c, id) AS opening, min(process_dt) AS entered, max(process_dt)
        AS last_seen
    FROM changes c
    JOIN (
        VALUES ('credit-appraisal', 'Appraisal'), ('credit-decision', 'Decisioning'), ('cpv', 'Ops'),
            ('credit-approval', 'Approval')
    ) names(stage, process_name) USING (stage)
    GROUP BY lapp_id, stage, process_name
),
timed AS (
    SELECT
        *,
        (SELECT min(process_dt) FROM changes c WHERE c.lapp_id = s.lapp_id AND c.process_dt > s.last_seen) AS finished,
        (SELECT min(process_dt) FROM application_events e
         WHERE e.lapp_id = s.lapp_id AND e.stage = s.stage AND e.kind = 'lapp_stage_work_started') AS started
    FROM stages s
)
SELECT
    lapp_id, process_name, opening.process_id AS process_id, opening.updated_by AS updated_by,
    opening.process_stage AS process_type, opening.process_status AS process_subtype,
    (finished IS NOT NULL)::INTEGER AS completed,
    entered AS initiated_dt, coalesce(started, entered) AS work_started_dt, finished AS completion_dt
FROM timed
