-- uses: live_applications, funnel_milestones
SELECT
    strftime(first_activity_dt, '%Y%m') AS start_month,
    coalesce(a['lapp/*/utm_source'].word, '') AS utm_source,
    count(*) AS applications,
    count(form_completed_dt) AS form_completed,
    count(orig_login_dt) AS appraised,
    count(decision_init_dt) AS decided,
    count(approval_done_dt) AS approved,
    count(rejected_dt) AS rejected,
    approved / applications AS approval_rate
FROM live_applications JOIN funnel_milestones USING (lapp_id)
WHERE first_activity_dt IS NOT NULL
GROUP BY start_month, utm_source
