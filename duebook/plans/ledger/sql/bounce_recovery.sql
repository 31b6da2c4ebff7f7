-- uses: loan_legs
WITH legs AS (
    FROM loan_legs WHERE entry_date <= DATE '2021-12-31'
),
bounces AS (
    SELECT sublan_id, entry_set_id, min(entry_date) AS bounce_date, sum(net)::DECIMAL(18, 2) AS amount
    FROM legs
    WHERE entry_set = 'bounce' AND account = 'loan account returns'
    GROUP BY ALL
),
recovered AS (
    SELECT
        b.sublan_id, b.entry_set_id,
        max(entry_date) FILTER (entry_date < bounce_date) AS previous_receipt_date,
        min(entry_date) FILTER (entry_date >= bounce_date) AS next_receipt_date,
        sum(if(entry_date BETWEEN bounce_date AND bounce_date + 7, debit, 0))::DECIMAL(18, 2) AS received_7,
        sum(if(entry_date BETWEEN bounce_date AND bounce_date + 30, debit, 0))::DECIMAL(18, 2) AS received_30,
        sum(if(entry_date BETWEEN bounce_date AND bounce_date + 90, debit, 0))::DECIMAL(18, 2) AS received_90
    FROM bounces b LEFT JOIN legs r ON r.sublan_id = b.sublan_id AND head = 'bank' AND debit > 0
    GROUP BY ALL
)
SELECT
    b.*,
    (SELECT sum(amount) FROM bounces other
     WHERE other.sublan_id = b.sublan_id AND other.bounce_date <= b.bounce_date)::DECIMAL(18, 2) AS bounced_to_date,
    (SELECT arg_max(stored_account, id) FROM legs
     WHERE legs.sublan_id = b.sublan_id AND head = 'loan status' AND entry_date <= b.bounce_date) AS loan_status,
    recovered.* EXCLUDE (sublan_id, entry_set_id)
FROM bounces b JOIN recovered USING (sublan_id, entry_set_id)
