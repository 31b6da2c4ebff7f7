-- uses: loan_daily_obs
SELECT
    sublan_id, obs_month,
    arg_min(opening_primary_dues, obs_date) AS opening_primary_dues,
    arg_min(opening_instalment_interest, obs_date) AS opening_instalment_interest,
    arg_min(opening_instalment_principal, obs_date) AS opening_instalment_principal,
    arg_min(opening_instalment, obs_date) AS opening_instalment,
    arg_min(opening_penalty_dues, obs_date) AS opening_penalty_dues,
    arg_min(opening_all_dues, obs_date) AS opening_all_dues,
    sum(knocked_off)::DECIMAL(18, 2) AS knocked_off,
    arg_max(closing_dues_account, obs_date) AS closing_dues_account,
    arg_max(closing_penalty_dues, obs_date) AS closing_penalty_dues,
    arg_max(closing_primary_dues, obs_date) AS closing_primary_dues,
    arg_max(closing_all_dues, obs_date) AS closing_all_dues,
    arg_max(closing_principal, obs_date) AS eom_closing_principal,
    arg_max(closing_instalment, obs_date) AS eom_closing_instalment,
    arg_max(closing_instalment_principal, obs_date) AS eom_closing_instalment_principal,
    arg_max(closing_instalment_interest, obs_date) AS eom_closing_instalment_interest,
    arg_max(dpd_days, obs_date) AS eom_dpd_days
FROM loan_daily_obs
GROUP BY sublan_id, obs_month
