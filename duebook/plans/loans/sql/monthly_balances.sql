-- uses: legs_to_month_end
SELECT sublan_id, obs_month, coalesce(COLUMNS(* EXCLUDE (sublan_id, obs_month)), 0)::DECIMAL(18, 2)
FROM (
    SELECT
        sublan_id, obs_month,
        sum(net) FILTER (account = 'loan sanction') AS loan_amount,
        sum(-net) FILTER (account = 'loan disbursed' AND in_month) AS loan_line_utilized,
        sum(-net) FILTER (account = 'loan disbursed') AS cum_loan_line_utilized,
        sum(-net) FILTER (account = 'loan line') AS loan_line_available,
        sum(-net) FILTER (account = 'loan account pending disbursement' AND head = 'loan account') AS pending_disbursal,
        sum(debit) FILTER (head = 'bank' AND in_month) AS bank_receipts,
        sum(debit) FILTER (head = 'bank') AS cum_bank_receipts,
        sum(-net) FILTER (account = 'loan account excess' AND head = 'loan account') AS cum_excess_amount,
        sum(net) FILTER (account = 'loan account principal' AND NOT in_month) AS opening_principal
    FROM legs_to_month_end
    GROUP BY sublan_id, obs_month
)
