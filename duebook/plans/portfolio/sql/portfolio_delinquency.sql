-- uses: dpd_buckets, graced_month_end
SELECT
    obs_month, dpd, dpd_movement,
    count(*) AS loans,
    sum(closing_principal)::DECIMAL(18, 2) AS principal,
    sum(closing_instalment)::DECIMAL(18, 2) AS overdue,
    sum(closing_instalment_principal)::DECIMAL(18, 2) AS overdue_principal,
    sum(closing_instalment_interest)::DECIMAL(18, 2) AS overdue_interest
FROM dpd_buckets JOIN graced_month_end USING (sublan_id, obs_month)
GROUP BY ALL
