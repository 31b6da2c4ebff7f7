-- uses: stream_post_snapshot
-- Each parent's old revisions are decided one after the other, carrying the list of those pruned so far.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT
        post_parent, post_id,
        row_number() OVER (PARTITION BY post_parent ORDER BY post_id) AS turn,
        (SELECT list(other.post_id) FROM stream_post_snapshot other
         WHERE other.post_parent = p.post_parent AND other.post_date > date_trunc('day', p.post_date)) AS newer
    FROM stream_post_snapshot p
    WHERE lower(rtrim(post_type, ' ')) = 'revision' AND post_date < DATE '2021-12-01' AND post_parent IS NOT NULL
),
walk(post_parent, turn, pruned) AS (
    SELECT post_parent, 0::BIGINT, []::BIGINT[] FROM turns WHERE turn = 1
    UNION ALL
    SELECT
        t.post_parent, t.turn,
        if(len(newer) - len(list_intersect(newer, pruned)) > 3, list_append(pruned, post_id), pruned)
    FROM walk w JOIN turns t ON t.post_parent = w.post_parent AND t.turn = w.turn + 1
)
SELECT post_id, post_parent, post_date, post_name, post_title
FROM stream_post_snapshot
WHERE post_id IN (SELECT unnest(arg_max(pruned, turn)) FROM walk GROUP BY post_parent)
