-- uses: loan_months, loan_legs
-- Each month of a loan with each leg dated through the month's end.
SELECT m.obs_month, m.obs_end, l.*, l.entry_date >= m.obs_start AS in_month
FROM loan_months m JOIN loan_legs l ON l.sublan_id = m.sublan_id AND l.entry_date <= m.obs_end
