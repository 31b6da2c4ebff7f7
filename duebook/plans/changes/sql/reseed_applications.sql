-- uses: attribute_maps, archived_applications
SELECT * FROM (
    SELECT id AS source_id, stamp, object_id, activity, object_type FROM data_changes WHERE object_type = 'lapp'
    UNION ALL
    SELECT NULL, '00000000000', object_id, 'changed', 'lapp'
    FROM attribute_maps
    WHERE store = 'lapp' AND a['lapp/*/lapp_id'] IS NOT NULL AND a['lapp/*/is_archived'].text IS NULL
)
WHERE object_id NOT IN (FROM archived_applications)
