-- uses: owned_legs
SELECT
    sublan_id, drawdown_id,
    accrual.due_date AS accrual_date,
    instalment.entry_date AS instalment_posted_date, instalment.credit AS instalment_amount,
    registration.due_date AS nach_date, registration.due_date + 5 AS nach_max_date,
    disbursal.entry_date AS drawdown_disbursal_date, disbursal.debit AS drawdown_disbursal_amount,
    payee.stored_account AS dealer, payee.stored_head AS beneficiary, payee.success_ref AS success_ref,
    subvention.credit AS dealer_subvention
FROM (
    SELECT
        sublan_id, drawdown_id,
        arg_max(leg, id) FILTER (txn_set = 'drawdown' AND entry_set = 'drawdown accrual' AND head = 'drawdown accrual'
                                 AND account = 'open drawdown accrual') AS accrual,
        arg_max(leg, id) FILTER (account = 'close drawdown instalment' AND head = 'drawdown instalment'
                                 AND reason = 'closed an instalment') AS instalment,
        arg_max(leg, id) FILTER (account = 'register drawdown nach' AND head = 'drawdown nach') AS registration,
        arg_max(leg, id) FILTER (entry_set = 'beneficiary disbursal' AND txn_set = 'drawdown'
                                 AND account = 'loan account principal' AND head = 'loan account') AS disbursal,
        arg_max(leg, id) FILTER (entry_set = 'beneficiary disbursal' AND head = 'dealer') AS payee,
        arg_max(leg, id) FILTER (entry_set = 'beneficiary disbursal' AND head = 'interest income') AS subvention
    FROM owned_legs leg
    GROUP BY sublan_id, drawdown_id
)
