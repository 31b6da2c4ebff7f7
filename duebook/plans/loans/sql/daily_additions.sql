-- uses: loan_days, loan_legs, leg_billing, leg_charges, moratorium_flags, dues_rules
WITH posted AS (
    SELECT
        sublan_id, entry_date AS obs_date,
        sum(billed) AS billed, sum(interest) AS interest, sum(principal) AS principal,
        sum(processing + foreclosure + late + broken_period + other + penalty + insurance) AS charged,
        sum(net) FILTER (account = 'penalty waiver' AND entry_set = 'receipt' AND (SELECT waivers FROM dues_rules))
            AS waived,
        bool_or(txn_set = 'eom moratorium') AS settled
    FROM loan_legs JOIN leg_charges USING (id) LEFT JOIN leg_billing USING (id)
    GROUP BY sublan_id, entry_date
),
days AS (
    SELECT *, billed < 0 OR billed > 0 AND moratorium_month = 0 AS falls_due
    FROM loan_days JOIN moratorium_flags USING (sublan_id, obs_month) LEFT JOIN posted USING (sublan_id, obs_date)
)
SELECT
    sublan_id, obs_date, moratorium_month,
    if(settled, 1, 0) AS eom_moratorium,
    if(falls_due, billed, 0)::DECIMAL(18, 2) AS added_instalment,
    if(falls_due, interest, 0)::DECIMAL(18, 2) AS added_instalment_interest,
    if(falls_due, principal, 0)::DECIMAL(18, 2) AS added_instalment_principal,
    if(NOT falls_due, billed, 0)::DECIMAL(18, 2) AS moratorium_instalment,
    coalesce(charged, 0)::DECIMAL(18, 2) AS added_penalty_dues,
    coalesce(waived, 0)::DECIMAL(18, 2) AS added_penalty_waiver
FROM days
