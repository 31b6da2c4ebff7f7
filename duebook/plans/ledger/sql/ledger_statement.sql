SELECT
    id, sublan_id, entry_date, txn_set, txn_set_id, entry_set, entry_set_id, debit, credit, account, subgroup, head,
    reason, due_date, txn_ref, success_ref
FROM loan_entries
WHERE sublan_id IN (SELECT object_id FROM data_changes WHERE object_type = 'sublan')
    AND lower(rtrim(sublan_id, ' ')) <> 'lan'
