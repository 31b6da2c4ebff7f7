-- uses: legs_to_month_end, loan_legs
WITH marked AS (
    SELECT
        *,
        entry_set IN ('bounce', 'late payment fees', 'gst late payment fees')
            AND account IN ('loan account returns', 'loan account late payment fees') AS is_bounce,
        min(entry_set_id) FILTER (is_bounce AND in_month) OVER (PARTITION BY sublan_id, obs_month) AS lowest_set
    FROM legs_to_month_end
),
late_fees AS (
    SELECT sublan_id, min(entry_date) AS first_fee FROM loan_legs
    WHERE account = 'loan account late payment fees'
    GROUP BY ALL
)
SELECT
    sublan_id, obs_month,
    bool_or(is_bounce AND in_month)::INTEGER AS bounce_month,
    count(*) FILTER (is_bounce AND in_month AND entry_set_id = lowest_set) AS no_of_bounces,
    count(*) FILTER (is_bounce) AS cum_no_of_bounces,
    strftime(least(min(entry_date) FILTER (account = 'loan account returns'), min(first_fee)), '%Y%m')
        AS first_bounce_month
FROM marked LEFT JOIN late_fees USING (sublan_id)
GROUP BY sublan_id, obs_month
