-- uses: attribute_maps
SELECT
    object_id AS lapp_id,
    applied.text AS lapp_date,
    strftime(applied.moment::DATE + 15, '%Y%m%d') AS shifted_date,
    coalesce(applied.moment >= DATE '2021-12-01', false) AS in_lookback
FROM (SELECT object_id, a['lapp/*/lapp_date'] AS applied FROM attribute_maps WHERE store = 'lapp')
WHERE applied IS NOT NULL
