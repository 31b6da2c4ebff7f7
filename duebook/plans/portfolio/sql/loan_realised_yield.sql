-- uses: loan_legs
WITH RECURSIVE flows AS MATERIALIZED (
    SELECT
        sublan_id, sum(net) AS cash,
        (entry_date - min(entry_date) OVER (PARTITION BY sublan_id)) / 365 AS elapsed
    FROM loan_legs
    WHERE head = 'bank' OR account IN ('principal transfer', 'transfer within limit')
    GROUP BY sublan_id, entry_date
    HAVING cash <> 0
),
brackets(sublan_id, step, low, high) AS (
    SELECT sublan_id, 0, 0.01::DOUBLE, 100::DOUBLE
    FROM flows
    GROUP BY sublan_id
    HAVING max(elapsed) FILTER (cash < 0) < min(elapsed) FILTER (cash > 0)
        AND sum(cash / pow(0.01, elapsed)) >= 0 AND sum(cash / pow(100, elapsed)) <= 0
    UNION ALL
    SELECT sublan_id, step + 1, if(worth > 0, middle, low), if(worth > 0, high, middle)
    FROM (
        SELECT sublan_id, step, low, high, (low + high) / 2 AS middle, sum(cash / pow((low + high) / 2, elapsed))
            AS worth
        FROM brackets JOIN flows USING (sublan_id)
        WHERE step < 60
        GROUP BY sublan_id, step, low, high
    )
)
SELECT
    sublan_id,
    coalesce(-sum(cash) FILTER (cash < 0), 0)::DECIMAL(18, 2) AS paid_out,
    coalesce(sum(cash) FILTER (cash > 0), 0)::DECIMAL(18, 2) AS received,
    (SELECT arg_max(low, step) FROM brackets b WHERE b.sublan_id = closed.sublan_id) AS yield_factor
FROM (SELECT DISTINCT sublan_id FROM loan_legs WHERE account = 'closed') closed
LEFT JOIN flows USING (sublan_id)
GROUP BY sublan_id
