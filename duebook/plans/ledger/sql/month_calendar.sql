SELECT strftime(obs_start, '%Y%m') AS obs_month, obs_start, last_day(obs_start) AS obs_end
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(entry_date)), max(entry_date), INTERVAL 1 MONTH))::DATE
        AS obs_start
    FROM loan_entries
)
