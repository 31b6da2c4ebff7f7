-- uses: loan_months, monthly_balances, monthly_charges, monthly_income, monthly_instalments, loan_milestones
-- uses: loan_status_history, schedule_asof, bounce_metrics, last_debit_outcome, moratorium_flags
-- uses: monthly_dues_rollup, graced_month_end, dpd_buckets, relevant_principal, loan_end_dates
-- uses: mandate_and_agreement, terms_of_both_kinds, attribute_maps
-- The monthly observation table as it is written.
SELECT
    * EXCLUDE (fees_income_insurance, eom_closing_instalment, eom_closing_instalment_interest, closing_instalment,
               instalment_consumed, relevant_month, is_product, store, object_id, a),
    if(is_product, 'product', 'scheme') AS product_or_scheme,
    if(is_product, sublan_id, lan_id) AS loan_id,
    a['lapp/*/loan_city_label'].text AS loan_city_label,
    a['lapp/*/debt_hypothecation'].text AS hypothecation,
    0::BIGINT AS cum_principal_receipt_count
FROM loan_months
JOIN monthly_balances USING (sublan_id, obs_month)
JOIN monthly_charges USING (sublan_id, obs_month)
JOIN monthly_income USING (sublan_id, obs_month)
JOIN monthly_instalments USING (sublan_id, obs_month)
JOIN loan_milestones USING (sublan_id, obs_month)
JOIN loan_status_history USING (sublan_id, obs_month)
JOIN schedule_asof USING (sublan_id, obs_month)
JOIN bounce_metrics USING (sublan_id, obs_month)
JOIN last_debit_outcome USING (sublan_id, obs_month)
JOIN moratorium_flags USING (sublan_id, obs_month)
JOIN monthly_dues_rollup USING (sublan_id, obs_month)
JOIN graced_month_end USING (sublan_id, obs_month)
JOIN dpd_buckets USING (sublan_id, obs_month)
JOIN relevant_principal USING (sublan_id, obs_month)
JOIN loan_end_dates USING (sublan_id, obs_month)
LEFT JOIN mandate_and_agreement USING (sublan_id)
LEFT JOIN terms_of_both_kinds USING (sublan_id)
LEFT JOIN attribute_maps ON store = 'lapp' AND object_id = lapp_id
