-- uses: application_archive_audit, attribute_maps, attribute_rows
WITH stored AS (
    SELECT
        object_id AS lapp_id, count(*) AS live_rows, count(*) FILTER (coll = 'lapp' AND name = 'is_archived') AS flags
    FROM attribute_rows
    WHERE store = 'lapp'
    GROUP BY ALL
)
SELECT
    lapp_id,
    CASE
        WHEN state = 'unpurged' AND a['lapp/*/lapp_stage'].word = 'junk' THEN 'erased'
        WHEN state IN ('leftovers', 'unmarked') AND unsaved_rows = 0 THEN 'cleared'
        WHEN state IN ('sound', 'purged', 'archive_only') THEN 'none'
        ELSE 'held'
    END AS action,
    CASE action
        WHEN 'erased' THEN live_rows
        WHEN 'cleared' THEN leftover_rows + if(state = 'unmarked', flags, 0)
        ELSE 0
    END AS removed_rows,
    coalesce(live_rows, 0) - removed_rows + if(action = 'cleared' AND state = 'unmarked', 1, 0) AS remaining_rows
FROM application_archive_audit
LEFT JOIN stored USING (lapp_id)
LEFT JOIN attribute_maps ON store = 'lapp' AND object_id = lapp_id
