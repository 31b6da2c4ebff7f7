-- uses: loan_months, drawdown_register, retired_applications, application_retention_run, archive_leads
-- uses: prune_revisions
SELECT 'loan_monthly_obs' AS table_name, count(*) AS row_count FROM loan_months
UNION ALL SELECT 'loan_dataset', count(DISTINCT sublan_id) FROM loan_months
UNION ALL SELECT 'drawdown_dataset', count(*) FROM drawdown_register
UNION ALL SELECT 'lapp_archive', count(*) FROM retired_applications
UNION ALL SELECT 'lapp_meta', count(*) FROM application_retention_run
UNION ALL SELECT 'lead_archive', count(*) FROM archive_leads
UNION ALL SELECT 'revision_backup', count(*) FROM prune_revisions
