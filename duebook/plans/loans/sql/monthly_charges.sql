-- uses: legs_to_month_end, leg_charges
SELECT sublan_id, obs_month, coalesce(COLUMNS(* EXCLUDE (sublan_id, obs_month)), 0)::DECIMAL(18, 2)
FROM (
    SELECT
        sublan_id, obs_month,
        sum(processing) FILTER (in_month) AS processing_fees,
        sum(processing) AS cum_processing_fees,
        sum(foreclosure) AS cum_foreclosure_fees,
        sum(late) AS cum_late_payment_fees,
        sum(broken_period) AS cum_bpi,
        sum(other) AS cum_other_interest,
        sum(penalty) AS cum_penalty_interest,
        sum(insurance) AS cum_insurance_fees,
        sum(penalty + late) AS cum_penalty_dues,
        cum_penalty_dues - lag(cum_penalty_dues) OVER (PARTITION BY sublan_id ORDER BY obs_month) AS penalty_dues
    FROM legs_to_month_end JOIN leg_charges USING (id)
    GROUP BY sublan_id, obs_month
)
