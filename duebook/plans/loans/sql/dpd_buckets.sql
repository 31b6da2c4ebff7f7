-- uses: graced_month_end, bucket_ranges
SELECT
    sublan_id, obs_month, dpd,
    lag(dpd, 1, '') OVER months AS previous_dpd,
    CASE
        WHEN low = coalesce(lag(low) OVER months, low) THEN 'stable'
        WHEN low > lag(low) OVER months THEN 'flow'
        WHEN dpd = 'Regular' THEN 'normalize'
        ELSE 'Roll Back'
    END AS dpd_movement
FROM graced_month_end JOIN bucket_ranges ON dpd_days BETWEEN low AND high
WINDOW months AS (PARTITION BY sublan_id ORDER BY obs_month)
