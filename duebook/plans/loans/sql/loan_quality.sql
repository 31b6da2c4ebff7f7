-- uses: graced_month_end
SELECT sublan_id, obs_month, dpd_days, closing_principal, loan_quality, loan_quality_days
FROM graced_month_end
JOIN (
    VALUES (0, 30, 'Standard', '000'), (31, 60, 'SMA1', '030'), (61, 90, 'SMA2', '060'),
        (91, 365, 'SubStandard', '090'), (366, 2147483647, 'Doubtful', '365+')
) grades(low, high, loan_quality, loan_quality_days) ON dpd_days BETWEEN low AND high
