-- uses: call_candidates, contacts
WITH numbers AS (
    SELECT
        object_type, mobile_number, min(object_id) AS object_id,
        count(*) * (SELECT count(*) FROM callcenter_queue q
                    WHERE q.mobile_number = c.mobile_number AND lower(rtrim(q.stage, ' ')) = 'open') AS open_count
    FROM call_candidates c
    GROUP BY object_type, mobile_number
)
SELECT
    n.*, agency,
    CASE
        WHEN g.object_id IS NULL THEN 'no_agency'
        WHEN object_type = 'lead' AND n.object_id IN (SELECT object_id FROM numbers WHERE object_type = 'lapp')
            THEN 'shadowed'
        WHEN mobile_number IN (
            SELECT mobile_number FROM contacts
            WHERE lapp_stage IN ('credit-appraisal', 'credit-decision', 'cpv', 'credit-approval')) THEN 'suppressed'
        WHEN open_count = 0 THEN 'enqueue'
        WHEN open_count = 1 THEN 'wait'
        ELSE 'discard'
    END AS action
FROM numbers n LEFT JOIN call_center_agencies g ON g.object_id = n.object_id
