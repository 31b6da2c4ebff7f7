-- uses: loan_legs
SELECT
    id, sublan_id, entry_date, credit,
    (sum(credit) OVER (PARTITION BY sublan_id ORDER BY id))::DECIMAL(18, 2) AS running_total
FROM loan_legs
WHERE entry_set = 'receipt' AND account = 'loan account instalment dues' AND credit > 0
