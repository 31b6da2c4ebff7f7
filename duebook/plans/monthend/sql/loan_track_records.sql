-- uses: loan_monthly_obs, loan_dataset
SELECT
    sublan_id, latest.obs_month, latest.closing_principal, latest.dpd_days,
    count(*) AS months_observed,
    count(*) FILTER (past.dpd_days > 0) AS months_overdue,
    count(*) FILTER (past.dpd_days > latest.dpd_days) AS months_worse,
    max(past.dpd_days) AS worst_dpd_days,
    max(past.dpd_days) FILTER (past.obs_start > latest.obs_start - INTERVAL 12 MONTH) AS recent_worst_dpd_days,
    min(date_diff('month', past.obs_start, latest.obs_start)::INTEGER) FILTER (past.dpd_days > 0)
        AS months_since_overdue,
    sum(if(past.obs_start > latest.obs_start - INTERVAL 12 MONTH, past.bank_receipts, 0))::DECIMAL(18, 2)
        AS recent_receipts
FROM loan_dataset latest JOIN loan_monthly_obs past USING (sublan_id)
GROUP BY ALL
