-- uses: loan_spans
SELECT sublan_id, obs_date, strftime(obs_date, '%Y%m') AS obs_month, obs_date - first_day + 1 AS row_num
FROM (SELECT *, unnest(generate_series(first_day, horizon, INTERVAL 1 DAY))::DATE AS obs_date FROM loan_spans)
