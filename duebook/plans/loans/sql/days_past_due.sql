-- uses: dues_waterfall, daily_additions
WITH lots AS (
    SELECT * FROM (
        SELECT sublan_id, obs_date AS lot_date, false AS is_interest, added_instalment_principal
            AS amount FROM daily_additions
        UNION ALL
        SELECT sublan_id, obs_date, true, added_instalment_interest FROM daily_additions
    )
    WHERE amount > 0
),
shares AS (
    SELECT
        w.sublan_id, obs_date, lot_date, is_interest,
        greatest(closing_instalment - sum(amount) OVER (PARTITION BY w.sublan_id, obs_date), 0) AS surplus,
        greatest(least(amount, closing_instalment - (sum(amount) OVER newest_first - amount)), 0) AS share,
        row_number() OVER newest_first = 1 AS is_newest
    FROM dues_waterfall w JOIN lots l ON l.sublan_id = w.sublan_id AND l.lot_date <= w.obs_date
    WHERE closing_instalment > 0
    WINDOW newest_first AS (PARTITION BY w.sublan_id, obs_date ORDER BY lot_date DESC, is_interest DESC)
),
split AS (
    SELECT
        sublan_id, obs_date,
        sum(share + if(is_newest, surplus, 0)) FILTER (NOT is_interest) AS principal,
        sum(share + if(is_newest, surplus, 0)) FILTER (is_interest) AS interest,
        if(max(surplus) > 0, max(lot_date), min(lot_date) FILTER (share > 0)) AS dpd_start
    FROM shares
    GROUP BY sublan_id, obs_date
),
counted AS (
    SELECT sublan_id, obs_date, sum(1 - moratorium_month) OVER (PARTITION BY sublan_id ORDER BY obs_date) AS so_far
    FROM daily_additions
)
SELECT
    today.sublan_id, today.obs_date,
    coalesce(principal, 0)::DECIMAL(18, 2) AS closing_instalment_principal,
    coalesce(interest, 0)::DECIMAL(18, 2) AS closing_instalment_interest,
    dpd_start,
    coalesce(today.so_far - since.so_far, 0)::INTEGER AS dpd_days
FROM counted today
LEFT JOIN split USING (sublan_id, obs_date)
LEFT JOIN counted since ON since.sublan_id = today.sublan_id AND since.obs_date = dpd_start
