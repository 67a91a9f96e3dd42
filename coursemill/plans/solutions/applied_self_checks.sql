-- Every work's self-check after applying the last valid post for it.
WITH winners AS (
    SELECT user_id, class_id, activity_id, choice, posted_at
    FROM form_posts
    JOIN (SELECT user_name, min(user_id) AS user_id FROM stored_users GROUP BY user_name) USING (user_name)
    WHERE form_name = 'self_check' AND choice IN ('same', 'different', 'better', 'close', 'none')
    QUALIFY row_number() OVER (PARTITION BY user_id, class_id, activity_id ORDER BY posted_at DESC, post_id DESC) = 1
)
SELECT
    user_id, class_id, activity_id,
    coalesce(choice, w.self_check) AS self_check,
    coalesce(date_trunc('second', posted_at), w.self_check_time) AS self_check_time,
    choice IS NOT NULL AS applied
FROM student_works w
LEFT JOIN winners USING (user_id, class_id, activity_id)
