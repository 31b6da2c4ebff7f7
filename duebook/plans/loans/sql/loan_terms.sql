-- uses: terms_of_both_kinds, mandate_and_agreement, attribute_maps
SELECT
    sublan_id,
    if(is_product, 'product', 'scheme') AS product_or_scheme,
    t.* EXCLUDE (sublan_id, is_product),
    a['lapp/*/loan_city_label'].text AS loan_city_label,
    a['lapp/*/debt_hypothecation'].text AS hypothecation,
    m.* EXCLUDE (sublan_id)
FROM terms_of_both_kinds t
JOIN mandate_and_agreement m USING (sublan_id)
LEFT JOIN attribute_maps ON store = 'lapp' AND object_id = lapp_id
