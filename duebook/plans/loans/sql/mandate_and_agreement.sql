-- uses: attribute_maps, attribute_rows
WITH filed AS (
    SELECT
        reference_id, object_id,
        arg_max_null(text, recency) FILTER (name = 'nach_status') AS nach_status,
        arg_max_null(text, recency) FILTER (name = 'nach_umrn') AS nach_umrn,
        arg_max_null(text, recency) FILTER (name = 'nach_mandate_id') AS nach_mandate_id,
        arg_max_null(text, recency) FILTER (name = 'nach_process') AS nach_process,
        arg_max_null(text, recency) FILTER (name = 'nach_frequency') AS nach_frequency,
        arg_max_null(text, recency) FILTER (name = 'agreement_process' AND kind = 'agreement') AS agreement_process,
        arg_max_null(text, recency) FILTER (name = 'agreement_created_date' AND kind = 'agreement')
            AS agreement_created_date
    FROM attribute_rows
    WHERE store = 'collection'
    GROUP BY ALL
)
SELECT
    l.object_id AS sublan_id,
    mandate.nach_status, mandate.nach_umrn, mandate.nach_mandate_id, mandate.nach_process, mandate.nach_frequency,
    TRY_CAST(a['sublan/*/nach_max_amount'].number AS DECIMAL(18, 2)) AS nach_max_amount,
    agreement.agreement_process, agreement.agreement_created_date,
    a['sublan/dealer/dealer_code'].text AS dealer_code,
    TRY_CAST(a['sublan/sublan/dealer_discount'].number AS DECIMAL(18, 2)) AS dealer_discount,
    if(rtrim(a['sublan/*/advance_instalments'].shown, ' ') = '', 0, a['sublan/*/advance_instalments'].whole)
        AS loan_advance_instalments
FROM attribute_maps l
LEFT JOIN filed mandate ON mandate.reference_id = l.object_id AND mandate.object_id = a['*/*/nach_id'].text
LEFT JOIN filed agreement
    ON agreement.reference_id = l.object_id
    AND agreement.object_id = coalesce(a['*/*/agreement_id'], a['*/*/ops_process_id']).text
WHERE l.store = 'sublan'
    AND l.object_id IN (SELECT object_id FROM attribute_rows WHERE store = 'sublan' AND coll = 'sublan')
