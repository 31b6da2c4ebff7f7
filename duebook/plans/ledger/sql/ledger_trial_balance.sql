WITH postings AS (
    SELECT
        lower(rtrim(head, ' ')) AS head, lower(rtrim(account, ' ')) AS account,
        date_trunc('month', entry_date) AS posted_in, debit, credit
    FROM loan_entries
    WHERE entry_date <= DATE '2021-12-31'
)
SELECT
    head, account, strftime(shown_in, '%Y%m') AS obs_month,
    count(*) FILTER (posted_in = shown_in) AS legs,
    sum(if(posted_in = shown_in, debit, 0))::DECIMAL(18, 2) AS total_debit,
    sum(if(posted_in = shown_in, credit, 0))::DECIMAL(18, 2) AS total_credit,
    sum(debit - credit)::DECIMAL(18, 2) AS closing_balance
FROM (SELECT *, unnest(generate_series(posted_in, DATE '2021-12-01', INTERVAL 1 MONTH)) AS shown_in FROM postings)
GROUP BY head, account, shown_in
