-- uses: attribute_maps, packed_objects
SELECT
    object_id AS lead_id, a['lead/*/lead_date'].moment::DATE AS lead_date, stamp, items AS lead_meta, item_count,
    1 AS is_lead_meta, 1 AS lead_meta_deleted
FROM attribute_maps JOIN packed_objects USING (store, object_id)
WHERE store = 'lead'
    AND a['lead/*/lead_id'] IS NOT NULL
    AND coalesce(a['lead/*/is_archived'].word, 'no') = 'no'
    AND lead_date <= DATE '2020-07-01'
