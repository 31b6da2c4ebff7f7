-- uses: attribute_maps, attribute_rows
WITH cities AS (
    SELECT lower(rtrim(object_id, ' ')) AS city, arg_max_null(filled, recency) AS city_squad
    FROM attribute_rows
    WHERE store = 'lookup' AND coll = 'loan_city' AND kind = 'term' AND name = 'squad'
    GROUP BY ALL
),
routed AS (
    SELECT
        app.object_id AS lapp_id,
        CASE
            WHEN app.a['lapp/*/lapp_status'].word IN ('appraisal-topup', 'topup-uncalled') THEN ['topup', 'type']
            WHEN scheme.a['*/scheme/squad'].word NOT IN ('', 'digital') THEN [scheme.a['*/scheme/squad'].text, 'scheme']
            WHEN city_squad IS NOT NULL THEN [city_squad, 'city']
            ELSE ['', 'none']
        END AS choice
    FROM attribute_maps app
    LEFT JOIN attribute_maps scheme ON scheme.store = 'lookup' AND scheme.object_id = app.a['lapp/*/req_scheme_id'].text
    LEFT JOIN cities ON city = app.a['lapp/*/loan_city'].word
    WHERE app.store = 'lapp'
)
SELECT lapp_id, choice[1] AS squad, choice[2] AS squad_source FROM routed
