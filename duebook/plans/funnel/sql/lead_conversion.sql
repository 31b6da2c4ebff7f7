-- uses: attribute_maps, loan_legs
SELECT
    coalesce(strftime(prospect.a['lead/*/lead_date'].moment, '%Y%m'), '') AS lead_month,
    coalesce(prospect.a['lead/*/utm_source'].word, '') AS utm_source,
    count(DISTINCT prospect.object_id) AS leads,
    count(DISTINCT prospect.object_id) FILTER (app.object_id IS NOT NULL) AS leads_applied,
    count(DISTINCT app.object_id) AS applications,
    count(DISTINCT prospect.object_id) FILTER (amount > 0) AS leads_funded,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS disbursed
FROM attribute_maps prospect
LEFT JOIN attribute_maps app ON app.store = 'lapp' AND app.a['lapp/*/lead_id'].text = prospect.object_id
LEFT JOIN attribute_maps loan ON loan.store = 'sublan' AND loan.a['sublan/*/lapp_id'].text = app.object_id
LEFT JOIN (
    SELECT sublan_id, sum(-net) AS amount FROM loan_legs
    WHERE account = 'loan disbursed' AND entry_date <= DATE '2021-12-31'
    GROUP BY ALL
) ON sublan_id = loan.object_id
WHERE prospect.store = 'lead'
GROUP BY lead_month, utm_source
