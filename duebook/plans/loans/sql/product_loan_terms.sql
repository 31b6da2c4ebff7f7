-- uses: attribute_maps
WITH loans AS (
    SELECT
        object_id, a,
        if(json_valid(a['sublan/loan_details/product_json'].text), a['sublan/loan_details/product_json'].text, '{}')
            AS doc
    FROM attribute_maps
    WHERE store = 'sublan' AND a['sublan/core/product_id'] IS NOT NULL
),
described AS (
    SELECT
        *,
        [if(json_type(doc, path) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(doc, path))
         FOR path IN ['$.base.label', '$.base.end_use', '$.bureau.account_type', '$.instalment.instalment_method',
                      '$.disbursal.beneficiary', '$.dealer.type']] AS product
    FROM loans
)
SELECT
    l.object_id AS sublan_id,
    l.a['sublan/core/product_id'].text AS loan_product,
    l.a['sublan/core/lapp_id'].text AS lapp_id,
    account.a['lan/*/customer_id'].text AS customer_id,
    l.a['sublan/core/nbfc'].text AS nbfc,
    l.a['sublan/core/virtual_account'].text AS sublan_virtual_account,
    l.a['sublan/loan_details/loan_tenure'].whole AS sublan_loan_tenure,
    TRY_CAST(l.a['sublan/loan_details/interest_rate'].number AS DECIMAL(18, 2)) AS sublan_loan_interest_rate,
    TRY_CAST(l.a['sublan/loan_details/sanction_amount'].number AS DECIMAL(18, 2)) AS sublan_loan_amount,
    l.a['sublan/loan_details/setup_date'].moment::DATE AS sublan_setup_date,
    if(rtrim(l.a['sublan/loan_details/advance_instalments'].shown, ' ') = '',
       0, l.a['sublan/loan_details/advance_instalments'].whole) AS sublan_advance_instalments,
    product[1] AS loan_product_label,
    product[2] AS loan_end_use,
    product[3] AS bureau_account_type,
    product[4] AS sublan_instalment_method,
    product[5] AS disbursal_beneficiary,
    product[6] AS sublan_dealer_code
FROM described l
LEFT JOIN attribute_maps account ON account.store = 'sublan' AND account.object_id = l.a['sublan/*/lan_id'].text
