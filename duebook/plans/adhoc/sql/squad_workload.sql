-- uses: live_applications, assign_squads, validate_mobiles, shift_date_keys
SELECT
    lower(rtrim(squad, ' ')) AS squad,
    coalesce(a['lapp/*/lapp_stage'].word, '') AS stage,
    count(*) AS applications,
    count(*) FILTER (validity = 'valid') AS reachable,
    count(*) FILTER (in_lookback) AS recent,
    count(*) FILTER (in_lookback AND shifted_date <= '20211231') AS ageing,
    count(*) FILTER (in_lookback AND shifted_date <= '20211231' AND validity = 'valid') AS ageing_reachable
FROM live_applications
JOIN assign_squads USING (lapp_id)
LEFT JOIN shift_date_keys USING (lapp_id)
LEFT JOIN validate_mobiles ON object_type = 'lapp' AND object_id = lapp_id
GROUP BY 1, 2
