-- uses: legs_to_month_end
SELECT
    sublan_id, obs_month,
    strftime(min(entry_date) FILTER (account = 'loan sanction'), '%Y%m%d') AS sanction_date,
    strftime(min(entry_date) FILTER (account = 'loan disbursed'), '%Y%m%d') AS first_loan_line_utilization_date,
    max(entry_date) FILTER (head = 'bank' AND debit > 0) AS last_bank_receipt_date,
    min(entry_date) FILTER (txn_set = 'monthly instalment') AS instalment_start_date,
    strftime(instalment_start_date, '%Y%m') AS first_instalment_month
FROM legs_to_month_end
GROUP BY sublan_id, obs_month
