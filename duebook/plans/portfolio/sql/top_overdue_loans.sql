-- uses: loan_dataset
SELECT
    city,
    (row_number() OVER (PARTITION BY city ORDER BY overdue DESC, dpd_days DESC, sublan_id))::INTEGER AS place,
    sublan_id, overdue, dpd_days, last_bank_receipt_date
FROM (
    SELECT
        *,
        coalesce(lower(rtrim(loan_city_label, ' ')), '') AS city,
        (closing_instalment_principal + closing_instalment_interest)::DECIMAL(18, 2) AS overdue
    FROM loan_dataset
    WHERE loan_closed_date IS NULL AND dpd_days > 0
)
QUALIFY place <= 10
