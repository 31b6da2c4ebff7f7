-- uses: attribute_maps
SELECT object_id FROM attribute_maps WHERE store = 'lapp' AND a['lapp/*/is_archived'].word = 'yes'
