-- uses: archived_applications
SELECT
    object_type, object_id, count(*) AS changes, min(id) AS first_id, max(id) AS last_id,
    (row_number() OVER (PARTITION BY object_type ORDER BY min(id)) + 499) // 500 AS batch_no
FROM data_changes
WHERE object_type = 'sublan' AND lower(rtrim(object_id, ' ')) <> 'lan'
    OR object_type = 'lapp' AND object_id NOT IN (FROM archived_applications)
GROUP BY object_type, object_id
