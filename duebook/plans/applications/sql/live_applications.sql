-- uses: attribute_maps
SELECT object_id AS lapp_id, a
FROM attribute_maps
WHERE store = 'lapp' AND a['lapp/*/is_archived'].word IS DISTINCT FROM 'yes'
