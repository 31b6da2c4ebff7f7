WITH changes AS (
    FROM process_turnaround WHERE lower(rtrim(process_type, ' ')) = 'lapp_status_change'
),
matched AS (
    SELECT
        w.*,
        (SELECT struct_pack(meta_value) FROM lapp_meta earlier
         WHERE earlier.object_id = w.object_id AND earlier.stamp < w.stamp
             AND lower(rtrim(earlier.coll_id, ' ')) = lower(rtrim(w.coll_id, ' '))
             AND lower(rtrim(earlier.meta_key, ' ')) = lower(rtrim(w.meta_key, ' '))
         ORDER BY earlier.stamp DESC, earlier.meta_value DESC NULLS LAST LIMIT 1) AS previous,
        (SELECT struct_pack(process_stage, process_dt) FROM changes
         WHERE lapp_id = w.object_id AND process_dt <= w.stamp ORDER BY process_dt DESC, id DESC LIMIT 1) AS entered,
        (SELECT struct_pack(process_stage, process_dt) FROM changes
         WHERE lapp_id = w.object_id AND process_dt > w.stamp ORDER BY process_dt, id LIMIT 1) AS upcoming
    FROM lapp_meta w
)
SELECT
    object_id, coll_id, meta_key, meta_value, updated_by, stamp,
    previous.meta_value AS previous_value,
    CASE
        WHEN previous IS NULL THEN 'new'
        WHEN previous.meta_value IS NOT DISTINCT FROM meta_value THEN 'same'
        ELSE 'changed'
    END AS edit,
    entered.process_stage AS stage, entered.process_dt AS stage_dt,
    upcoming.process_stage AS next_stage, upcoming.process_dt AS next_stage_dt
FROM matched
