-- uses: attribute_maps, attribute_rows
SELECT
    l.object_id AS sublan_id,
    l.a['sublan/sublan/scheme_id'].text AS loan_product,
    l.a['sublan/sublan/lapp_id'].text AS lapp_id,
    app.a['lapp/*/customer_id'].text AS customer_id,
    l.a['sublan/sublan/nbfc'].text AS nbfc,
    l.a['sublan/sublan/virtual_account'].text AS sublan_virtual_account,
    l.a['sublan/sublan/tenure'].whole AS sublan_loan_tenure,
    TRY_CAST(l.a['sublan/sublan/interest_rate'].number AS DECIMAL(18, 2)) AS sublan_loan_interest_rate,
    TRY_CAST(l.a['sublan/sublan/sanction_amount'].number AS DECIMAL(18, 2)) AS sublan_loan_amount,
    l.a['sublan/sublan/setup_date'].moment::DATE AS sublan_setup_date,
    if(rtrim(l.a['sublan/sublan/advance_instalments'].shown, ' ') = '',
       0, l.a['sublan/sublan/advance_instalments'].whole) AS sublan_advance_instalments,
    scheme.a['scheme/scheme/scheme_label'].text AS loan_product_label,
    app.a['lapp/*/decision_end_use'].text AS loan_end_use,
    scheme.a['scheme/scheme/bureau_account_type'].text AS bureau_account_type,
    scheme.a['instalment_method/scheme/default'].text AS sublan_instalment_method,
    scheme.a['disbursal_beneficiary/scheme/default'].text AS disbursal_beneficiary,
    l.a['sublan/dealer/dealer_code'].text AS sublan_dealer_code,
    scheme.a['scheme/scheme/product_category'].text AS product_category
FROM attribute_maps l
LEFT JOIN attribute_maps scheme ON scheme.store = 'lookup' AND scheme.object_id = l.a['sublan/sublan/scheme_id'].text
LEFT JOIN attribute_maps app ON app.store = 'lapp' AND app.object_id = l.a['sublan/sublan/lapp_id'].text
WHERE l.store = 'sublan'
    AND l.a['sublan/core/product_id'] IS NULL
    AND l.object_id IN (SELECT object_id FROM attribute_rows WHERE store = 'sublan' AND coll = 'sublan')
