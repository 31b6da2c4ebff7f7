-- uses: loan_days, loan_spans
SELECT sublan_id, obs_month, lan_id, date_trunc('month', min(obs_date))::DATE AS obs_start, max(obs_date) AS obs_end
FROM loan_days JOIN loan_spans USING (sublan_id)
GROUP BY sublan_id, obs_month, lan_id
