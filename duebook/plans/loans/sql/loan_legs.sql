-- The legs of all loans, with labels in lower case.
SELECT
    * REPLACE (
        lower(rtrim(account, ' ')) AS account,
        lower(rtrim(head, ' ')) AS head,
        lower(rtrim(entry_set, ' ')) AS entry_set,
        lower(rtrim(txn_set, ' ')) AS txn_set,
        lower(rtrim(subgroup, ' ')) AS subgroup,
        lower(rtrim(reason, ' ')) AS reason
    ),
    account AS stored_account, head AS stored_head, subgroup AS stored_subgroup, debit - credit AS net
FROM loan_entries
WHERE lower(rtrim(sublan_id, ' ')) <> 'lan'
