-- uses: attribute_rows
-- Each object's attributes as a map from 'collection/type/key', where '*' stands for any collection or type.
WITH paths AS (
    SELECT *, unnest([coll || '/' || kind, coll || '/*', '*/' || kind, '*/*']) || '/' || name AS path
    FROM attribute_rows
),
newest AS (
    SELECT
        store, object_id, path,
        arg_max(struct_pack(text, filled, shown := coalesce(text, ''), number, whole, moment, stamp,
                            word := lower(rtrim(text, ' '))), recency) AS attribute
    FROM paths
    GROUP BY ALL
)
SELECT store, object_id, map_from_entries(list((path, attribute))) AS a
FROM newest
GROUP BY ALL
