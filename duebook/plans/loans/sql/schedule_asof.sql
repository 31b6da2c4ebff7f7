-- uses: legs_to_month_end
WITH documents AS (
    SELECT sublan_id, obs_month, arg_max_null(current_meta, id) FILTER (account = 'current meta') AS posted
    FROM legs_to_month_end
    GROUP BY ALL
),
fields AS (
    SELECT
        *,
        CASE WHEN json_type(doc, '$.' || name) NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(doc, '$.' || name)
        END AS text,
        CASE WHEN rtrim(text, ' ') <> ''
            THEN coalesce(nullif(regexp_extract(text, '^ *([+-]?[0-9]*\.?[0-9]+)', 1), ''), '0')
        END AS number,
        TRY_CAST(trunc(TRY_CAST(number AS DECIMAL(38, 18))) AS INTEGER) AS whole,
        TRY_CAST(number AS DECIMAL(18, 2)) AS amount,
        CASE WHEN regexp_full_match(text, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN try_strptime(text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y%m%d'])::DATE
        END AS day
    FROM (
        SELECT
            sublan_id, obs_month, if(json_valid(posted), posted, '{}') AS doc,
            unnest(['tenure', 'interest_rate', 'end_date', 'next_instalment_date', 'next_instalment_due_date',
                    'next_instalment_amount', 'instalments_left', 'instalments_total']) AS name
        FROM documents
    )
)
SELECT
    sublan_id, obs_month,
    max(whole) FILTER (name = 'tenure') AS loan_tenure,
    max(amount) FILTER (name = 'interest_rate') AS interest_rate,
    max(day) FILTER (name = 'end_date') AS instalment_end_date,
    max(day) FILTER (name = 'next_instalment_date') AS next_instalment_date,
    max(day) FILTER (name = 'next_instalment_due_date') AS next_instalment_due_date,
    max(amount) FILTER (name = 'next_instalment_amount') AS next_instalment_amount,
    max(whole) FILTER (name = 'instalments_left') AS instalments_left,
    max(whole) FILTER (name = 'instalments_total') AS instalments_total
FROM fields
GROUP BY ALL
