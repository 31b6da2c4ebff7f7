-- uses: live_applications
WITH parts AS (
    SELECT
        *,
        a['lapp/*/fixed_income'].text[:6] AS income_text,
        a['lapp/*/cibil_score'].text[:3] AS cibil_text,
        TRY_CAST(regexp_extract(cibil_text, '^ *([+-]?[0-9]+)', 1) AS INTEGER) AS cibil,
        a['lapp/*/req_tenure'] AS tenure,
        a['lapp/*/crif_score'] AS crif,
        date_sub('year', a['lapp/*/dob'].moment::DATE, DATE '2021-12-31')::INTEGER AS years_old,
        a['lapp/*/lapp_datetime'] AS applied,
        a['lapp/*/auto_rejection_rule'].shown AS rejection_rule
    FROM live_applications
)
SELECT
    lapp_id,
    TRY_CAST(a['lapp/*/req_amount'].number AS DECIMAL(11, 0)) AS req_amount,
    CASE WHEN rtrim(income_text, ' ') <> ''
        THEN coalesce(nullif(regexp_extract(income_text, '^ *([+-]?[0-9]*\.?[0-9]+)', 1), ''), '0')::DECIMAL(8, 0)
    END AS fixed_income,
    CASE WHEN tenure.whole BETWEEN 0 AND 239 THEN tenure.whole WHEN tenure.filled IS NOT NULL THEN 0 END
        AS requested_tenure,
    CASE WHEN cibil BETWEEN 0 AND 998 THEN cibil WHEN rtrim(cibil_text, ' ') <> '' THEN 0 END AS cibil_score,
    CASE WHEN crif.whole BETWEEN 0 AND 998 THEN crif.whole WHEN crif.filled IS NOT NULL THEN 0 END AS crif_score,
    CASE WHEN years_old BETWEEN 21 AND 99 THEN years_old WHEN a['lapp/*/dob'].filled IS NOT NULL THEN 0 END AS age,
    CASE WHEN regexp_full_match(applied.text, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(applied.text, '%d-%m-%Y %H:%M:%S')
        ELSE applied.moment
    END AS lapp_datetime,
    (lower(rtrim(a['lapp/*/read_bank_statement'].shown, ' ')) = 'full')::INTEGER AS bank_statement_read,
    (lower(rtrim(a['lapp/*/auto_approval'].shown, ' ')) = 'yes')::INTEGER AS auto_approval,
    (rtrim(rejection_rule, ' ') <> '')::INTEGER AS auto_reject,
    rejection_rule AS auto_reject_reason,
    if(a['lapp/*/kyc_verified'].word = 'yes', a['lapp/*/kyc_verified'].stamp, NULL) AS kyc_completed_dt
FROM parts
