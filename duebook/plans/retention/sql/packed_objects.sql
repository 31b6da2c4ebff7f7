-- All rows of each application and lead as a sorted JSON array.
SELECT
    store, object_id, max(stamp) AS stamp, count(*) AS item_count,
    '[' || string_agg(item, ',' ORDER BY item) || ']' AS items
FROM (
    SELECT *, to_json(struct_pack(coll_id, coll_type, meta_key, meta_value))::VARCHAR AS item
    FROM (SELECT 'lapp' AS store, * FROM lapp_meta UNION ALL SELECT 'lead', * FROM lead_meta)
)
GROUP BY store, object_id
