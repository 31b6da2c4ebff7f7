-- uses: dpd_buckets, loan_spans, bucket_ranges
WITH RECURSIVE states AS (SELECT dpd AS state FROM bucket_ranges UNION ALL SELECT 'Closed'),
months AS (
    SELECT
        obs_month,
        if(is_closed AND obs_month = strftime(horizon, '%Y%m'), 'Closed', dpd) AS state,
        lead(state) OVER (PARTITION BY sublan_id ORDER BY obs_month) AS next_state
    FROM dpd_buckets JOIN loan_spans USING (sublan_id)
    WHERE obs_month <= '202112'
),
chances AS (
    SELECT state, coalesce(next_state, state) AS target, count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM states LEFT JOIN (SELECT * FROM months WHERE next_state IS NOT NULL) USING (state)
    GROUP BY state, target
),
walk(months_ahead, state, loans) AS (
    SELECT 0, state, count(*)::DOUBLE FROM months WHERE obs_month = '202112' AND state <> 'Closed' GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, target, sum(loans * chance)
    FROM walk JOIN chances USING (state)
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT months_ahead, state, coalesce(loans, 0) AS expected_loans
FROM (SELECT state, unnest(range(13))::INTEGER AS months_ahead FROM states)
LEFT JOIN walk USING (months_ahead, state)
