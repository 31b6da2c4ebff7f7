-- uses: loan_legs, drawdown_register
-- Each drawdown with every leg of the transactions that name it.
SELECT drawdown_id, l.*
FROM (SELECT DISTINCT sublan_id, txn_set_id, stored_subgroup AS drawdown_id FROM loan_legs)
SEMI JOIN drawdown_register USING (sublan_id, drawdown_id)
JOIN loan_legs l USING (sublan_id, txn_set_id)
