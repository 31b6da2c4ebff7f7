-- The rows of all attribute tables, with labels in lower case and the value read as a number and as a time.
WITH stored AS (
    SELECT 'sublan' AS store, * FROM sublan
    UNION ALL BY NAME SELECT 'collection' AS store, '' AS coll_id, * FROM sublan_collection
    UNION ALL BY NAME SELECT 'lapp' AS store, * FROM lapp_meta
    UNION ALL BY NAME SELECT 'lead' AS store, * FROM lead_meta
    UNION ALL BY NAME SELECT 'lookup' AS store, * FROM lookup_meta
)
SELECT
    store, object_id, reference_id, stamp,
    lower(rtrim(coll_id, ' ')) AS coll,
    lower(rtrim(coll_type, ' ')) AS kind,
    lower(rtrim(meta_key, ' ')) AS name,
    meta_value AS text,
    CASE WHEN rtrim(text, ' ') <> '' THEN text END AS filled,
    CASE WHEN filled IS NOT NULL
        THEN coalesce(nullif(regexp_extract(text, '^ *([+-]?[0-9]*\.?[0-9]+)', 1), ''), '0')
    END AS number,
    TRY_CAST(trunc(TRY_CAST(number AS DECIMAL(38, 18))) AS INTEGER) AS whole,
    CASE
        WHEN text LIKE '0000%' THEN NULL
        WHEN regexp_full_match(text, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
        THEN try_strptime(text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y%m%d'])
    END AS moment,
    row_number() OVER (ORDER BY stamp, text NULLS FIRST) AS recency
FROM stored
