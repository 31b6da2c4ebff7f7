-- uses: legs_to_month_end
SELECT sublan_id, obs_month, coalesce(COLUMNS(* EXCLUDE (sublan_id, obs_month)), 0)::DECIMAL(18, 2)
FROM (
    SELECT
        sublan_id, obs_month,
        sum(interest) FILTER (account = 'dealer interest') AS interest_income_dealer,
        sum(interest) FILTER (account = 'broken period interest') AS interest_income_bpi,
        sum(interest) FILTER (account = 'days interest') AS interest_income_days,
        sum(interest) FILTER (regexp_full_match(account, 'monthly interest\((emi|interest only|flat|adb)\)'))
            AS interest_income_monthly_interest,
        sum(fee) FILTER (account = 'processing fees' AND in_month) AS fees_income_pf,
        sum(fee) FILTER (account = 'foreclosure fees' AND in_month) AS fees_income_foreclosure,
        round(0.15 * sum(fee) FILTER (account = 'insurance fees'), 2) AS fees_income_insurance
    FROM (
        SELECT *, if(head = 'interest income' AND in_month, -net, 0) AS interest, if(head = 'fee income', -net, 0)
            AS fee
        FROM legs_to_month_end
    )
    GROUP BY sublan_id, obs_month
)
