-- uses: retired_applications
SELECT lapp_id, lapp_date, stamp, lapp_stage, item_count AS removed_rows
FROM retired_applications
WHERE lapp_stage = 'junk'
