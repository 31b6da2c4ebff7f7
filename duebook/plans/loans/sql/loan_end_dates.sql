-- uses: schedule_asof, terms_of_both_kinds, attribute_maps
WITH months AS (
    SELECT
        s.sublan_id, obs_month, instalment_end_date, a,
        coalesce(is_product, false) AS of_product,
        try(sublan_setup_date + to_months(sublan_loan_tenure)) AS moved,
        if(year(moved) BETWEEN 1 AND 9999, moved::DATE, NULL) AS fallback,
        a['txn/txn/emi_end_date'] AS written,
        CASE WHEN regexp_full_match(written['text'], '[0-9]{1,2} [A-Za-z]+, ?[0-9]{4}')
            THEN try_strptime(replace(written['text'], ', ', ','), '%d %B,%Y')::DATE
        END AS readable,
        if(of_product OR written IS NULL, NULL, coalesce(readable, fallback)) AS scheme_end
    FROM schedule_asof s
    LEFT JOIN terms_of_both_kinds USING (sublan_id)
    LEFT JOIN attribute_maps ON store = 'sublan' AND object_id = s.sublan_id
)
SELECT
    sublan_id, obs_month,
    if(of_product, coalesce(instalment_end_date, fallback), NULL) AS loan_end_date,
    strftime(loan_end_date, '%d %B, %Y') AS loan_end_date_label,
    if(of_product, a['sublan/loan_details/loan_end_date'].text, strftime(scheme_end, '%Y%m%d')) AS sublan_loan_end_date,
    strftime(scheme_end, '%d %B, %Y') AS sublan_loan_end_date_label
FROM months
