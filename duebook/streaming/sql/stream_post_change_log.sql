SELECT
    change_id,
    strftime(changed_at, '%Y%m%d%H') || if(minute(changed_at) <= 30, '00', '30') AS stamp,
    post_id, 'changed' AS activity, 'post' AS post_type,
    post_name[:255] AS post_name,
    post_title[:255] AS post_title,
    coalesce(TRY_CAST(regexp_extract(item.meta_value, '^ *([+-]?[0-9]+)', 1) AS INTEGER), 0) AS last_edited
FROM (SELECT *, unnest(postmeta) AS item FROM (SELECT DISTINCT ON (change_id) * FROM post_changes))
WHERE lower(rtrim(item.meta_key, ' ')) = '_edit_last'
