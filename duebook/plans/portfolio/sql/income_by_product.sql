-- uses: monthly_balances, monthly_income, terms_of_both_kinds
SELECT *, if(opening_principal > 0, 12 * interest_income / opening_principal, NULL) AS annual_yield
FROM (
    SELECT
        obs_month,
        coalesce(lower(rtrim(nbfc, ' ')), '') AS nbfc,
        coalesce(lower(rtrim(loan_product, ' ')), '') AS loan_product,
        count(*) AS loans,
        sum(opening_principal)::DECIMAL(18, 2) AS opening_principal,
        sum(loan_line_utilized)::DECIMAL(18, 2) AS disbursed,
        sum(interest_income_dealer + interest_income_bpi + interest_income_days
            + interest_income_monthly_interest)::DECIMAL(18, 2) AS interest_income,
        sum(fees_income_pf + fees_income_foreclosure)::DECIMAL(18, 2) AS fee_income
    FROM monthly_balances
    JOIN monthly_income USING (sublan_id, obs_month)
    LEFT JOIN terms_of_both_kinds USING (sublan_id)
    GROUP BY ALL
)
