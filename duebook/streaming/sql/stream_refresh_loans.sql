-- uses: loan_dataset, loan_monthly_obs, drawdown_register
SELECT
    sublan_id, obs_month, loan_product, customer_id, loan_status, closing_principal, closing_all_dues, dpd_days, dpd,
    dpd_movement, nach_status,
    (SELECT count(*) FROM loan_monthly_obs m WHERE m.sublan_id = l.sublan_id) AS month_rows,
    (SELECT count(*) FROM drawdown_register d WHERE d.sublan_id = l.sublan_id) AS drawdown_rows,
    (SELECT sum(bank_receipts) FROM loan_monthly_obs m WHERE m.sublan_id = l.sublan_id)::DECIMAL(18, 2)
        AS total_receipts
FROM loan_dataset l
WHERE sublan_id IN (SELECT object_id FROM data_changes WHERE object_type = 'sublan')
