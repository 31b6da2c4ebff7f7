SELECT
    lapp_id,
    (sum(balance) FILTER (debt = 'housing'))::DECIMAL(18, 2) AS hl_current_outstanding,
    (sum(balance) FILTER (debt = 'card'))::DECIMAL(18, 2) AS cc_current_outstanding,
    (sum(balance) FILTER (debt = 'other'))::DECIMAL(18, 2) AS non_hl_current_outstanding
FROM (
    SELECT
        lapp_id,
        lower(rtrim(acct_type, ' ')) AS kind,
        CASE
            WHEN kind IN ('housing loan', 'microfinance housing loan', 'microfinance – housing loan') THEN 'housing'
            WHEN kind IN ('credit card', 'non-funded credit facility', 'kisan credit card', 'secured credit card',
                          'corporate credit card', 'loan on credit card') THEN 'card'
            WHEN kind IS NOT NULL THEN 'other'
        END AS debt,
        CASE WHEN rtrim(current_bal, ' ') <> '' THEN TRY_CAST(
            coalesce(nullif(regexp_extract(current_bal, '^ *([+-]?[0-9]*\.?[0-9]+)', 1), ''), '0') AS DECIMAL(18, 2))
        END AS balance
    FROM credit_accounts
    WHERE lapp_id IS NOT NULL
)
GROUP BY lapp_id
