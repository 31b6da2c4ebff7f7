-- uses: instalment_totals, receipt_totals
SELECT
    i.id, i.sublan_id, i.entry_date, i.debit,
    min(r.id) AS receipt_id,
    arg_min(r.entry_date, r.id) AS settled_date,
    (settled_date - i.entry_date)::INTEGER AS days_late
FROM instalment_totals i
LEFT JOIN receipt_totals r ON r.sublan_id = i.sublan_id AND r.running_total >= i.running_total
GROUP BY i.id, i.sublan_id, i.entry_date, i.debit
