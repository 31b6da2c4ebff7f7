-- uses: contacts, call_routing
WITH with_duplicates AS (
    SELECT * EXCLUDE (stage, status, reason), [stage, status, reason] AS state FROM callcenter_queue
    UNION ALL BY NAME
    SELECT object_type, object_id, mobile_number, ['closed', 'Discarded', 'Duplicate Entry'] AS state
    FROM call_routing
    WHERE action = 'discard' AND object_type = 'lead'
),
with_new AS (
    SELECT * REPLACE (
        if(mobile_number IN (SELECT mobile_number FROM call_routing WHERE action = 'discard' AND object_type = 'lapp'),
           ['closed', 'Discarded', 'New Application'], state) AS state)
    FROM with_duplicates
    UNION ALL BY NAME
    SELECT
        object_type, object_id, r.mobile_number, agency, ['open', NULL, NULL] AS state,
        a[object_type || '/*/personal_email'].shown AS personal_email,
        a[object_type || '/*/loan_city'].shown AS loan_city,
        a[object_type || '/*/' || object_type || '_date'].shown AS object_date,
        if(object_type = 'lapp', a['lapp/*/channel_code'].shown, NULL) AS channel_code,
        if(object_type = 'lapp', a['lapp/*/req_scheme_id'].shown, NULL) AS product
    FROM call_routing r JOIN contacts USING (object_type, object_id)
    WHERE action = 'enqueue'
),
settled AS (
    SELECT * REPLACE (
        if(lower(rtrim(state[1], ' ')) <> 'closed' AND object_id IN (
               SELECT object_id FROM contacts
               WHERE flag.text IS NOT NULL AND lapp_stage NOT IN ('incomplete-application', 'channel-app')),
           ['closed', 'do-not-call', 'Application moved ahead'], state) AS state)
    FROM with_new
)
SELECT
    object_type, object_id, mobile_number, agency, state[1] AS stage, state[2] AS status, state[3] AS reason,
    personal_email, channel_code, product, loan_city, object_date
FROM settled
