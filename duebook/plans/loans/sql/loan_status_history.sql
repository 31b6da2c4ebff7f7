-- uses: legs_to_month_end, loan_legs
SELECT
    sublan_id, obs_month,
    arg_max(stored_account, id) FILTER (head = 'loan status') AS loan_status,
    (SELECT arg_max(l.stored_account, l.id) FROM loan_legs l WHERE l.sublan_id = m.sublan_id AND l.head = 'loan status')
        AS final_loan_status,
    arg_min(entry_date, id) FILTER (account = 'closed') AS loan_closed_date,
    coalesce(arg_min(credit, id) FILTER (entry_set = 'close' AND account = 'loan account principal'), 0)::DECIMAL(18, 2)
        AS closure_amount,
    arg_min(
        CASE account
            WHEN 'principal transfer' THEN 'Principal Transfer'
            WHEN 'transfer within limit' THEN 'Transfer within'
            ELSE 'Bank'
        END, id) FILTER (entry_set = 'close') AS closure_mode
FROM legs_to_month_end m
GROUP BY sublan_id, obs_month
