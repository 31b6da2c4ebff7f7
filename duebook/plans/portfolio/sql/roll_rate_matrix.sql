-- uses: dpd_buckets, graced_month_end
SELECT
    obs_month, previous_dpd, dpd,
    count(*) AS loans,
    sum(earlier_principal)::DECIMAL(18, 2) AS principal,
    loans / sum(loans) OVER origin AS loan_share,
    principal / nullif(sum(principal) OVER origin, 0) AS principal_share
FROM (
    SELECT *, lag(closing_principal) OVER (PARTITION BY sublan_id ORDER BY obs_month) AS earlier_principal
    FROM dpd_buckets JOIN graced_month_end USING (sublan_id, obs_month)
)
WHERE earlier_principal IS NOT NULL
GROUP BY obs_month, previous_dpd, dpd
WINDOW origin AS (PARTITION BY obs_month, previous_dpd)
