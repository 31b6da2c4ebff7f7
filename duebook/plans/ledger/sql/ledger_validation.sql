SELECT
    sublan_id, entry_set_id,
    if(sum(debit) = sum(credit), 'repeated', 'unbalanced') AS problem,
    min(id) AS first_id,
    count(*) AS legs,
    legs - count(DISTINCT (lower(rtrim(account, ' ')), lower(rtrim(head, ' ')), entry_date, debit, credit))
        AS repeated_legs,
    sum(debit)::DECIMAL(18, 2) AS total_debit,
    sum(credit)::DECIMAL(18, 2) AS total_credit
FROM loan_entries
GROUP BY sublan_id, entry_set_id
HAVING total_debit <> total_credit OR repeated_legs > 0
