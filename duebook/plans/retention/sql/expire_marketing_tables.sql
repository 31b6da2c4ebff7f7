-- uses: attribute_rows
SELECT
    object_id AS table_name,
    arg_max_null(moment, recency) FILTER (name = 'expiry_date') AS expiry_date,
    coalesce(expiry_date < TIMESTAMP '2021-12-31 18:00:00', false) AS expired
FROM attribute_rows
WHERE store = 'lookup' AND kind = 'marketing_table'
GROUP BY object_id
