-- uses: loan_legs
SELECT
    id, sublan_id, entry_date, due_date, debit,
    (sum(debit) OVER (PARTITION BY sublan_id ORDER BY id))::DECIMAL(18, 2) AS running_total
FROM loan_legs
WHERE txn_set = 'monthly instalment' AND entry_set = 'instalment' AND account = 'loan account monthly instalment'
    AND debit > 0
