SELECT object_id, coll_id, meta_key, meta_value, stamp, count(*) OVER same_key AS writes
FROM (
    SELECT * REPLACE (lower(rtrim(coll_id, ' ')) AS coll_id, lower(rtrim(meta_key, ' ')) AS meta_key) FROM lapp_meta
)
WINDOW same_key AS (PARTITION BY object_id, coll_id, meta_key)
QUALIFY row_number() OVER (same_key ORDER BY stamp DESC, meta_value DESC NULLS LAST) = 1
