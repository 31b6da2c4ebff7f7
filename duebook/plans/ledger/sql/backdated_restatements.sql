-- uses: legs_to_month_end
SELECT
    sublan_id, obs_month,
    sum(if(account = 'loan account principal' AND entry_timestamp::DATE <= obs_end, net, 0))::DECIMAL(18, 2)
        AS principal_as_reported,
    sum(if(account = 'loan account principal', net, 0))::DECIMAL(18, 2) AS principal,
    sum(if(head = 'bank' AND entry_timestamp::DATE <= obs_end, debit, 0))::DECIMAL(18, 2) AS receipts_as_reported,
    sum(if(head = 'bank', debit, 0))::DECIMAL(18, 2) AS receipts
FROM legs_to_month_end
GROUP BY sublan_id, obs_month
HAVING principal <> principal_as_reported OR receipts <> receipts_as_reported
