-- uses: attribute_maps, attribute_rows
WITH parsed AS (
    SELECT
        lapp_id,
        coalesce(lower(rtrim(lapp_stage, ' ')) = 'junk' AND p.lapp_meta IS NULL, false) AS is_stub,
        CASE WHEN json_type(TRY_CAST(p.lapp_meta AS JSON)) = 'ARRAY'
                -- DuckDB accepts a comma before a closing bracket, which JSON does not.
                AND NOT regexp_matches(regexp_replace(p.lapp_meta, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
            THEN json_extract(TRY_CAST(p.lapp_meta AS JSON), '$[*]')
        END AS elements
    FROM prior_lapp_archive p
),
records AS (
    SELECT
        lapp_id, is_stub,
        if(len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements), elements, NULL) AS items
    FROM parsed
),
saved AS (
    SELECT
        lapp_id, lower(rtrim(item ->> 'coll_id', ' ')) AS coll, lower(rtrim(item ->> 'coll_type', ' ')) AS kind,
        lower(rtrim(item ->> 'meta_key', ' ')) AS name, item ->> 'meta_value' AS text
    FROM (SELECT lapp_id, unnest(items) AS item FROM records)
),
live AS (
    SELECT
        r.object_id AS lapp_id,
        coalesce(is_stub, false) OR NOT (r.coll = 'lapp' AND r.name IN ('lapp_id', 'is_archived')) AS is_leftover,
        EXISTS (FROM saved s WHERE (s.lapp_id, s.coll, s.kind, s.name) = (r.object_id, r.coll, r.kind, r.name)
                    AND s.text IS NOT DISTINCT FROM r.text) AS is_saved
    FROM attribute_rows r LEFT JOIN records ON records.lapp_id = r.object_id
    WHERE store = 'lapp'
),
counted AS (
    SELECT
        lapp_id, count(*) AS live_rows, count(*) FILTER (is_leftover) AS leftovers,
        count(*) FILTER (is_leftover AND NOT is_saved) AS unsaved
    FROM live
    GROUP BY ALL
),
marked AS (
    SELECT object_id AS lapp_id, true AS is_marked
    FROM attribute_maps
    WHERE store = 'lapp' AND a['lapp/*/is_archived'].word = 'yes'
)
SELECT
    lapp_id,
    CASE
        WHEN is_stub IS NULL THEN 'missing'
        WHEN is_stub THEN if(live_rows > 0, 'unpurged', 'purged')
        WHEN items IS NULL THEN 'unreadable'
        WHEN live_rows IS NULL THEN 'archive_only'
        WHEN is_marked IS NULL THEN 'unmarked'
        WHEN leftovers > 0 THEN 'leftovers'
        ELSE 'sound'
    END AS state,
    coalesce(len(items), 0) AS archived_items,
    coalesce(leftovers, 0) AS leftover_rows,
    coalesce(unsaved, 0) AS unsaved_rows
FROM records FULL JOIN marked USING (lapp_id) LEFT JOIN counted USING (lapp_id)
