-- uses: loan_legs, loan_spans, graced_month_end
WITH cohorts AS (
    SELECT sublan_id, date_trunc('month', min(entry_date)) AS cohort
    FROM loan_legs JOIN loan_spans USING (sublan_id)
    WHERE account = 'loan disbursed' AND entry_date <= least(horizon, DATE '2021-12-31')
    GROUP BY sublan_id
),
worst AS (
    SELECT c.sublan_id, cohort, reached, max(dpd_days) AS dpd_days
    FROM (SELECT *, unnest(generate_series(cohort, DATE '2021-12-01', INTERVAL 1 MONTH)) AS reached FROM cohorts) c
    JOIN graced_month_end g ON g.sublan_id = c.sublan_id AND g.obs_month <= strftime(reached, '%Y%m')
    GROUP BY ALL
)
SELECT
    strftime(cohort, '%Y%m') AS cohort_month,
    date_diff('month', cohort, reached)::INTEGER AS months_on_book,
    count(*) AS loans,
    count(*) FILTER (dpd_days > 30) AS ever_30,
    count(*) FILTER (dpd_days > 90) AS ever_90,
    ever_30 / loans AS rate_30,
    ever_90 / loans AS rate_90
FROM worst
GROUP BY cohort, reached
