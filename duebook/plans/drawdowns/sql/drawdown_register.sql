-- uses: loan_legs
SELECT
    sublan_id, stored_subgroup AS drawdown_id, lan_id,
    row_number() OVER (PARTITION BY sublan_id ORDER BY stored_subgroup) AS row_num,
    entry_date AS drawdown_open_date,
    if(head = 'drawdown', credit, NULL) AS opening_credit
FROM (
    SELECT * FROM loan_legs
    WHERE stored_subgroup IS NOT NULL AND head IN ('drawdown', 'drawdown instalment') AND account = 'open ' || head
    QUALIFY row_number() OVER (PARTITION BY sublan_id, stored_subgroup ORDER BY head <> 'drawdown', id) = 1
)
