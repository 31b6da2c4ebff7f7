-- uses: retired_applications
SELECT *, 1 AS is_lapp_meta, 1 AS lapp_meta_deleted
FROM retired_applications
WHERE lapp_stage = 'incomplete-application'
