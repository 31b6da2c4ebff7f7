-- uses: monthly_dues_rollup, monthly_instalments, bounce_metrics, legs_to_month_end
SELECT
    obs_month,
    count(*) FILTER (instalment > 0) AS loans_billed,
    count(*) FILTER (bounce_month = 1) AS loans_bounced,
    sum(opening_instalment)::DECIMAL(18, 2) AS opening_overdue,
    sum(instalment)::DECIMAL(18, 2) AS billed,
    sum(paid)::DECIMAL(18, 2) AS collected,
    if(opening_overdue + billed > 0, collected / (opening_overdue + billed), NULL) AS efficiency
FROM monthly_dues_rollup
JOIN monthly_instalments USING (sublan_id, obs_month)
JOIN bounce_metrics USING (sublan_id, obs_month)
JOIN (
    SELECT
        sublan_id, obs_month,
        sum(if(in_month AND entry_set = 'receipt' AND account = 'loan account instalment dues', -net, 0)) AS paid
    FROM legs_to_month_end
    GROUP BY ALL
) USING (sublan_id, obs_month)
GROUP BY obs_month
