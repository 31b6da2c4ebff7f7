-- uses: narrow_dues_rules AS dues_rules, loan_monthly_obs
SELECT * FROM loan_monthly_obs
