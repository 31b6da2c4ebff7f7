-- uses: loan_legs
WITH balances AS (
    SELECT
        d.sublan_id, d.entry_date, place, name,
        coalesce(sum(net), 0)::DECIMAL(18, 2) AS balance
    FROM (
        SELECT *, unnest([0, 1, 2, 3]) AS place, unnest(['Principal', 'Instalment Dues', 'Dues', 'Excess']) AS name
        FROM (SELECT DISTINCT sublan_id, entry_date FROM loan_legs)
    ) d
    LEFT JOIN loan_legs l
        ON l.sublan_id = d.sublan_id AND l.account = 'loan account ' || lower(name) AND l.entry_date <= d.entry_date
    GROUP BY ALL
)
SELECT
    sublan_id,
    * EXCLUDE (sublan_id, current_meta) REPLACE (debit::DECIMAL(18, 2) AS debit, credit::DECIMAL(18, 2) AS credit)
FROM loan_entries
WHERE lower(rtrim(sublan_id, ' ')) <> 'lan'
UNION ALL BY NAME
SELECT
    sublan_id, entry_date,
    ('999999999' || place || strftime(entry_date, '%Y%m%d'))::BIGINT AS id,
    if(name = 'Excess', 0, balance) AS debit,
    if(name = 'Excess', -balance, 0) AS credit,
    name || ' Summary' AS txn_set, txn_set AS entry_set, txn_set AS account, txn_set AS head,
    'Total Outstanding ' || name AS reason,
    'ZZZ00000000' AS txn_set_id, 'ZZZ00000000' AS entry_set_id,
    'ZZZZ' AS lan_id, 'ZZZZ' AS posted_by, 'ZZZZZ' AS voucher_no,
    TIMESTAMP '2021-12-31 18:00:00' AS entry_timestamp
FROM balances
