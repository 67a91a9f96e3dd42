-- The solutions after the last edit of each activity, without the ids, which are free for inserted rows.
WITH winners AS (
    SELECT activity_id, post_text, post_id FROM form_posts
    WHERE form_name = 'solution' AND activity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY posted_at DESC, post_id DESC) = 1
)
SELECT
    solution_id AS previous_id, activity_id,
    if(post_id IS NULL, s.post_text, w.post_text) AS post_text,
    CASE WHEN solution_id IS NULL THEN 'inserted' WHEN post_id IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM solutions s
FULL JOIN winners w USING (activity_id)
