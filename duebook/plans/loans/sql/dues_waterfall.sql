-- uses: daily_additions, daily_closing_balances
WITH RECURSIVE days AS MATERIALIZED (
    SELECT
        *,
        bool_or(added_instalment_principal > 0 OR added_instalment_interest > 0)
            OVER (PARTITION BY sublan_id ORDER BY obs_date) AS has_lots
    FROM daily_additions JOIN daily_closing_balances USING (sublan_id, obs_date)
),
walk(sublan_id, row_num, penalties, set_aside, overdue, rest) AS (
    SELECT sublan_id, 0::BIGINT, 0::DECIMAL(18, 2), 0::DECIMAL(18, 2), 0::DECIMAL(18, 2), 0::DECIMAL(18, 2)
    FROM days WHERE row_num = 1
    UNION ALL
    SELECT sublan_id, row_num, p, e, if(has_lots, greatest(x, 0), 0), dues - p - e - x
    FROM (
        SELECT
            d.sublan_id, d.row_num, has_lots, closing_dues_account AS dues,
            least(penalties + added_penalty_dues - added_penalty_waiver, dues) AS p,
            least(if(eom_moratorium = 1, 0, set_aside + moratorium_instalment), dues - p) AS e,
            least(overdue + added_instalment, dues - p - e) AS x
        FROM walk w JOIN days d ON d.sublan_id = w.sublan_id AND d.row_num = w.row_num + 1
    )
)
SELECT
    sublan_id, obs_date, penalties AS closing_penalty_dues, set_aside AS closing_eom_adjustment,
    overdue AS closing_instalment, rest AS closing_primary_dues
FROM days JOIN walk USING (sublan_id, row_num)
