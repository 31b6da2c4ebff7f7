-- uses: drawdown_dataset
SELECT *, failed / nullif(succeeded + failed, 0) AS failure_rate
FROM (
    SELECT
        coalesce(lower(rtrim(dealer, ' ')), '') AS dealer,
        strftime(drawdown_disbursal_date, '%Y%m') AS obs_month,
        count(*) AS drawdowns,
        count(DISTINCT sublan_id) AS loans,
        sum(coalesce(drawdown_disbursal_amount, 0))::DECIMAL(18, 2) AS disbursed,
        sum(coalesce(dealer_subvention, 0))::DECIMAL(18, 2) AS subvention,
        count(*) FILTER (nach_status = 'Success') AS succeeded,
        count(*) FILTER (nach_status LIKE '%Bounce') AS failed
    FROM drawdown_dataset
    WHERE drawdown_disbursal_date IS NOT NULL
    GROUP BY ALL
)
