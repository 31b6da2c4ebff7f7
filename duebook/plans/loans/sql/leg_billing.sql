-- uses: loan_legs
-- What each leg of an instalment adds to the instalment and to its two parts.
SELECT
    id,
    if(account = 'loan account monthly instalment', net, 0) AS billed,
    if(head = 'interest income', -net, 0) AS interest,
    if(account = 'loan account principal', -net, 0) AS principal
FROM loan_legs
WHERE entry_set IN ('monthly instalment', 'instalment', 'advance emi', 'advance instalments', 'advance credit')
