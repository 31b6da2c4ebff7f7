-- uses: retired_applications
SELECT object_id, coll_id, coll_type, meta_key, meta_value, m.stamp
FROM lapp_meta m LEFT JOIN retired_applications ON lapp_id = object_id
WHERE lapp_id IS NULL
    OR lapp_stage <> 'junk' AND lower(rtrim(coll_id, ' ')) = 'lapp' AND lower(rtrim(meta_key, ' ')) = 'lapp_id'
UNION ALL
SELECT lapp_id, 'lapp', 'application_details', 'is_archived', 'yes', TIMESTAMP '2021-12-31 18:00:00'
FROM retired_applications
WHERE lapp_stage <> 'junk'
