-- uses: loan_days, loan_legs, dues_rules
SELECT
    d.sublan_id, obs_date, row_num,
    sum(principal)::DECIMAL(18, 2) AS closing_principal,
    sum(dues)::DECIMAL(18, 2) AS closing_dues_account
FROM loan_days d
JOIN (
    SELECT
        sublan_id, entry_date,
        sum(if(account = 'loan account principal', net, 0)) AS principal,
        sum(if(account IN (SELECT unnest(accounts) FROM dues_rules), net, 0)) AS dues
    FROM loan_legs
    GROUP BY sublan_id, entry_date
) l ON l.sublan_id = d.sublan_id AND l.entry_date <= d.obs_date
GROUP BY ALL
