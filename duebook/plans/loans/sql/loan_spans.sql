-- uses: loan_legs
SELECT
    sublan_id,
    arg_min(lan_id, id) AS lan_id,
    min(entry_date) AS first_day,
    bool_or(account = 'closed') AS is_closed,
    coalesce(max(entry_date) FILTER (account = 'closed'), DATE '2021-12-31') AS horizon
FROM loan_legs
GROUP BY sublan_id
HAVING first_day <= horizon
