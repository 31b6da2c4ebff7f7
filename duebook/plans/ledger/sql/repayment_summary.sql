-- uses: loan_legs, instalment_totals, receipt_totals
SELECT
    sublan_id, total_receipt,
    coalesce(sum(debit) FILTER (running_total <= total_receipt), 0)::DECIMAL(18, 2) AS total_adjusted,
    (total_receipt - total_adjusted)::DECIMAL(18, 2) AS total_diff,
    count(*) FILTER (running_total > total_receipt) AS open_instalments,
    coalesce(sum(debit) FILTER (running_total > total_receipt), 0)::DECIMAL(18, 2) AS gross_left
FROM (
    SELECT sublan_id, coalesce(sum(credit), 0)::DECIMAL(18, 2) AS total_receipt
    FROM (SELECT DISTINCT sublan_id FROM loan_legs) LEFT JOIN receipt_totals USING (sublan_id)
    GROUP BY ALL
)
LEFT JOIN instalment_totals USING (sublan_id)
GROUP BY sublan_id, total_receipt
