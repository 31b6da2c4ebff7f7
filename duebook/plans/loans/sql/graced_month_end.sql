-- uses: loan_daily_obs
SELECT
    sublan_id, obs_month,
    least(dpd_days, next_dpd) AS dpd_days,
    least(closing_principal, next_closing_principal) AS closing_principal,
    if(is_lower, next_closing_instalment, closing_instalment) AS closing_instalment,
    if(is_lower, next_closing_instalment_principal, closing_instalment_principal) AS closing_instalment_principal,
    if(is_lower, next_closing_instalment_interest, closing_instalment_interest) AS closing_instalment_interest
FROM (SELECT *, next_closing_instalment < closing_instalment AS is_lower FROM loan_daily_obs)
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY sublan_id, obs_month)
