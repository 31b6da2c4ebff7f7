-- uses: daily_closing_balances, daily_additions, dues_waterfall, days_past_due
WITH days AS (
    SELECT
        *,
        (closing_primary_dues + closing_instalment + closing_penalty_dues + closing_eom_adjustment)::DECIMAL(18, 2)
            AS closing_all_dues
    FROM daily_closing_balances
    JOIN daily_additions USING (sublan_id, obs_date)
    JOIN dues_waterfall USING (sublan_id, obs_date)
    JOIN days_past_due USING (sublan_id, obs_date)
)
SELECT
    d.sublan_id, d.obs_date, d.row_num, strftime(d.obs_date, '%Y%m') AS obs_month,
    d.moratorium_month, d.eom_moratorium, 1 - d.moratorium_month AS is_dpd_day,
    d.added_instalment, d.added_instalment_interest, d.added_instalment_principal,
    d.added_penalty_dues, d.added_penalty_waiver,
    if(d.eom_moratorium = 1, -coalesce(eve.closing_eom_adjustment, 0), d.moratorium_instalment) AS added_eom_adjustment,
    (d.added_instalment + d.added_penalty_dues + added_eom_adjustment)::DECIMAL(18, 2) AS added_all_dues,
    coalesce(eve.closing_primary_dues, 0) AS opening_primary_dues,
    coalesce(eve.closing_instalment_interest, 0) AS opening_instalment_interest,
    coalesce(eve.closing_instalment_principal, 0) AS opening_instalment_principal,
    coalesce(eve.closing_instalment, 0) AS opening_instalment,
    coalesce(eve.closing_penalty_dues, 0) AS opening_penalty_dues,
    coalesce(eve.closing_eom_adjustment, 0) AS opening_eom_adjustment,
    coalesce(eve.closing_all_dues, 0) AS opening_all_dues,
    (opening_all_dues + added_all_dues + added_eom_adjustment - d.closing_dues_account)::DECIMAL(18, 2) AS knocked_off,
    d.closing_dues_account, d.closing_penalty_dues, d.closing_eom_adjustment, d.closing_instalment,
    d.closing_instalment_principal, d.closing_instalment_interest, d.closing_primary_dues, d.closing_all_dues,
    d.closing_principal, d.dpd_start, d.dpd_days,
    grace.dpd_days AS next_dpd,
    grace.closing_principal AS next_closing_principal,
    grace.closing_instalment AS next_closing_instalment,
    grace.closing_instalment_principal AS next_closing_instalment_principal,
    grace.closing_instalment_interest AS next_closing_instalment_interest
FROM days d
LEFT JOIN days eve ON eve.sublan_id = d.sublan_id AND eve.obs_date = d.obs_date - 1
LEFT JOIN days grace ON grace.sublan_id = d.sublan_id AND grace.obs_date = last_day(d.obs_date) + 2
