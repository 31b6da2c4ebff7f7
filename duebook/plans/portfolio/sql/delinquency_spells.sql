-- uses: loan_daily_obs, loan_spans
SELECT
    sublan_id,
    (row_number() OVER (PARTITION BY sublan_id ORDER BY min(obs_date)))::INTEGER AS spell_no,
    min(obs_date) AS start_date,
    max(obs_date) AS end_date,
    count(*)::INTEGER AS spell_days,
    max(closing_instalment) AS peak_overdue,
    max(dpd_days) AS peak_dpd_days,
    end_date <> horizon AS cured
FROM (
    SELECT *, row_num - row_number() OVER (PARTITION BY sublan_id ORDER BY obs_date) AS clear_days_before
    FROM loan_daily_obs
    WHERE closing_instalment > 0
)
JOIN loan_spans USING (sublan_id)
GROUP BY sublan_id, horizon, clear_days_before
