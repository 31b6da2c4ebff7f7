-- uses: live_applications, attribute_maps
WITH linked AS (
    SELECT
        lapp_id, app.a['lapp/*/lan_id'].text AS account,
        arg_min(loan.a['sublan/*/ops_process_id'].filled, loan.object_id) AS process
    FROM live_applications app
    LEFT JOIN (
        SELECT * FROM attribute_maps WHERE store = 'sublan' AND a['sublan/*/ops_process'].word = 'active'
    ) loan ON loan.a['sublan/*/lan_id'].text = app.a['lapp/*/lan_id'].filled
    GROUP BY ALL
)
SELECT
    lapp_id, coalesce(account[:50], '') AS lan_id, coalesce(process[:50], '') AS process_id,
    a['*/bv/bv_created_date'].moment AS bv_init_dt,
    a['*/bv/bv_closed_date'].moment AS bv_done_dt,
    a['*/bv/bv_vendor'].text[:100] AS bv_vendor,
    a['*/cpv_office/cpv_office_created_date'].moment AS cpv_office_init_dt,
    a['*/cpv_office/cpv_office_closed_date'].moment AS cpv_office_done_dt,
    a['*/cpv_office/cpv_office_vendor'].text[:100] AS cpv_office_vendor,
    a['*/cpv_resi/cpv_resi_created_date'].moment AS cpv_resi_init_dt,
    a['*/cpv_resi/cpv_resi_closed_date'].moment AS cpv_resi_done_dt,
    a['*/cpv_resi/cpv_resi_vendor'].text[:100] AS cpv_resi_vendor
FROM linked LEFT JOIN attribute_maps ON store = 'collection' AND object_id = process
