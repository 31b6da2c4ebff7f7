-- uses: loan_months, loan_legs
SELECT
    sublan_id, obs_month,
    (count(*) FILTER (
        head = 'interest income' AND subgroup = 'moratorium' AND entry_date BETWEEN obs_start AND obs_end
        OR txn_set = 'eom moratorium' AND subgroup = 'eom_moratorium' AND due_date BETWEEN obs_start AND obs_end
    ) > 0)::INTEGER AS moratorium_month,
    max(moratorium_month) OVER (PARTITION BY sublan_id) AS moratorium
FROM loan_months JOIN loan_legs USING (sublan_id)
GROUP BY sublan_id, obs_month
