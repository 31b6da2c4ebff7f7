-- uses: all_monthly_columns
SELECT
    lapp_id, loan_id, lan_id, customer_id, sublan_id, product_or_scheme, product_category, obs_start, obs_end,
    obs_month, sublan_loan_amount, loan_amount, loan_status, loan_city_label, loan_product, loan_product_label,
    closing_principal, bank_receipts, last_bank_receipt_date, cum_processing_fees, cum_instalment, penalty_dues,
    moratorium_month, instalment, closing_dues_account, opening_all_dues, knocked_off, closing_all_dues,
    closing_penalty_dues, closing_instalment_principal, closing_instalment_interest, closing_primary_dues,
    relevant_principal, dpd_days, dpd_movement, dpd, previous_dpd, cum_principal_receipt_count, sanction_date,
    loan_closed_date, no_of_bounces, cum_no_of_bounces, loan_end_date, hypothecation, nach_status, instalments_left,
    next_instalment_date, fees_income_pf, interest_income_monthly_interest, opening_principal, last_nach_status,
    eom_dpd_days, agreement_process
FROM all_monthly_columns
