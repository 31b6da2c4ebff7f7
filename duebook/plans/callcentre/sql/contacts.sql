-- uses: attribute_maps
-- Applications and leads, each with the attributes of its own collection.
SELECT
    store AS object_type, object_id, a,
    a[store || '/*/cc_queue'] AS flag,
    a[store || '/*/mobile_number'] AS phone,
    phone['text'] AS mobile_number,
    coalesce(regexp_full_match(mobile_number, '(\+91|0)?[6-9][0-9]{9}'), false) AS is_valid,
    if(store = 'lapp', a['lapp/*/lapp_stage'].word, NULL) AS lapp_stage
FROM attribute_maps
WHERE store IN ('lapp', 'lead')
