-- uses: legs_to_month_end, loan_legs
SELECT
    m.sublan_id, m.obs_month,
    arg_min(
        CASE
            WHEN entry_set = 'bounce' THEN 'Bounce'
            WHEN entry_set IN ('nach not presented', 'drawdown nach not presented') THEN 'Not Presented'
            ELSE 'success'
        END, id) AS last_nach_status,
    arg_min(entry_date, id) AS last_nach_date
FROM (
    SELECT sublan_id, obs_month, max(txn_set_id) FILTER (in_month AND txn_set = 'nach update') AS last_txn
    FROM legs_to_month_end
    GROUP BY ALL
) m
LEFT JOIN loan_legs l
    ON l.sublan_id = m.sublan_id AND l.txn_set_id = m.last_txn
    AND (head IN ('bank', 'nach', 'not presented') OR account IN ('loan account excess', 'loan account returns'))
GROUP BY m.sublan_id, m.obs_month
