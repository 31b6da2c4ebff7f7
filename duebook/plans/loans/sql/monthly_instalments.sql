-- uses: legs_to_month_end, leg_billing
SELECT
    *,
    lag(instalment) OVER months AS previous_instalment,
    (sum(instalment) OVER months)::DECIMAL(18, 2) AS cum_instalment,
    (sum(instalment_interest) OVER months)::DECIMAL(18, 2) AS cum_instalment_interest,
    (sum(instalment_principal) OVER months)::DECIMAL(18, 2) AS cum_instalment_principal
FROM (
    SELECT
        sublan_id, obs_month,
        coalesce(sum(billed) FILTER (in_month), 0)::DECIMAL(18, 2) AS instalment,
        if(instalment = 0, 0, sum(interest) FILTER (in_month))::DECIMAL(18, 2) AS instalment_interest,
        if(instalment = 0, 0, sum(principal) FILTER (in_month))::DECIMAL(18, 2) AS instalment_principal
    FROM legs_to_month_end LEFT JOIN leg_billing USING (id)
    GROUP BY sublan_id, obs_month
)
WINDOW months AS (PARTITION BY sublan_id ORDER BY obs_month)
