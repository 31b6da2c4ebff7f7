SELECT post_id, change_id, changed_at, post_parent, post_type, post_date, post_name, post_title
FROM post_changes
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'delete'
