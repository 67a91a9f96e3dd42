-- What becomes of each form post.
WITH sent AS (
    SELECT *, (SELECT min(user_id) FROM stored_users u WHERE u.user_name = p.user_name) AS user_id
    FROM (SELECT DISTINCT * FROM form_posts) p
),
checked AS (
    SELECT *, CASE
        WHEN form_name = 'solution' THEN if(activity_id IS NULL, 'no_activity', NULL)
        WHEN form_name <> 'self_check' THEN 'unknown_form'
        WHEN coalesce(choice, '') NOT IN ('same', 'different', 'better', 'close', 'none') THEN 'invalid_choice'
        WHEN user_id IS NULL THEN 'unknown_user'
        WHEN NOT EXISTS (
            FROM student_works w
            WHERE w.user_id = s.user_id AND w.class_id = s.class_id AND w.activity_id = s.activity_id
        ) THEN 'unknown_work'
    END AS refusal
    FROM sent s
),
contested AS (
    SELECT *, first(post_id) OVER (
        PARTITION BY refusal, form_name, activity_id, if(form_name = 'self_check', (user_id, class_id), NULL)
        ORDER BY posted_at DESC, post_id DESC
    ) AS winner
    FROM checked
)
SELECT
    post_id, form_name, activity_id, user_id,
    EXISTS (FROM user_roles r WHERE r.user_id = c.user_id AND role_name = 'Admin') AS by_admin,
    coalesce(refusal, if(winner = post_id, 'applied', 'superseded')) AS outcome,
    if(outcome = 'superseded', winner, NULL) AS superseded_by
FROM contested c
