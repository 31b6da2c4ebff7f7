-- uses: loan_dataset
SELECT
    customer_id,
    count(*) AS loans,
    count(*) FILTER (is_open) AS open_loans,
    sum(if(is_open, loan_amount, 0))::DECIMAL(18, 2) AS sanctioned,
    sum(if(is_open, closing_principal, 0))::DECIMAL(18, 2) AS principal,
    sum(if(is_open, closing_all_dues, 0))::DECIMAL(18, 2) AS dues,
    max(dpd_days) FILTER (is_open) AS worst_dpd_days,
    first(sublan_id ORDER BY dpd_days DESC, sublan_id) FILTER (is_open) AS worst_loan
FROM (SELECT *, loan_closed_date IS NULL AS is_open FROM loan_dataset)
WHERE rtrim(customer_id, ' ') <> ''
GROUP BY customer_id
