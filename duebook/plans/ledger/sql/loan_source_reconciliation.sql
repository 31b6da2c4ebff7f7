-- uses: loan_legs, attribute_maps, attribute_rows
WITH posted AS (
    SELECT sublan_id, count(*) AS leg_count, sum(if(account = 'loan sanction', net, 0)) AS sanctioned
    FROM loan_legs
    GROUP BY ALL
),
terms AS (
    SELECT
        object_id AS sublan_id, true AS has_terms,
        TRY_CAST(a['sublan/*/sanction_amount'].number AS DECIMAL(18, 2)) AS terms_sanction,
        a['sublan/*/lan_id'].filled AS account_id, a['sublan/*/lapp_id'].filled AS application_id,
        a['sublan/*/scheme_id'].filled AS scheme_id, a['sublan/*/nach_id'].filled AS mandate_id
    FROM attribute_maps
    WHERE store = 'sublan' AND lower(rtrim(object_id, ' ')) <> 'lan'
        AND object_id IN (SELECT object_id FROM attribute_rows WHERE store = 'sublan' AND coll = 'sublan')
),
loans AS (
    FROM posted FULL JOIN terms USING (sublan_id)
)
SELECT
    sublan_id, coalesce(leg_count, 0) AS legs, coalesce(sanctioned, 0)::DECIMAL(18, 2) AS ledger_sanction,
    terms_sanction,
    concat_ws(
        ',',
        if(has_terms IS NULL, 'no_terms', NULL),
        if(leg_count IS NULL, 'no_legs', NULL),
        if(terms_sanction <> sanctioned, 'sanction', NULL),
        if(EXISTS (FROM loan_legs l WHERE l.sublan_id = loans.sublan_id AND lan_id <> account_id), 'account', NULL),
        if(application_id IS NOT NULL AND NOT EXISTS (FROM lapp_meta WHERE object_id = application_id),
           'application', NULL),
        if(scheme_id IS NOT NULL AND NOT EXISTS (
               FROM attribute_rows WHERE store = 'lookup' AND kind = 'scheme' AND object_id = scheme_id),
           'scheme', NULL),
        if(mandate_id IS NOT NULL AND NOT EXISTS (
               FROM sublan_collection WHERE object_id = mandate_id AND reference_id = loans.sublan_id),
           'mandate', NULL)
    ) AS problems
FROM loans
