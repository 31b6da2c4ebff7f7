-- uses: loan_legs, dues_rules
SELECT
    sublan_id,
    count(*) AS legs,
    sum(if(account = 'loan account principal', net, 0))::DECIMAL(18, 2) AS principal,
    sum(if(account IN (SELECT unnest(accounts) FROM dues_rules), net, 0))::DECIMAL(18, 2) AS dues,
    sum(if(head = 'bank', debit, 0))::DECIMAL(18, 2) AS bank_receipts,
    arg_max(stored_account, id) FILTER (head = 'loan status') AS loan_status,
    max(entry_date) AS last_entry_date
FROM loan_legs
GROUP BY sublan_id
