-- The ids behind the user names in form posts.
SELECT
    p.user_name,
    (SELECT min(u.user_id) FROM stored_users u WHERE u.user_name = p.user_name) AS user_id,
    (SELECT count(*) FROM stored_users u WHERE u.user_name = p.user_name) AS accounts,
    (
        SELECT min(u.user_id) FROM stored_users u
        WHERE lower(rtrim(u.user_name, ' ')) = lower(rtrim(p.user_name, ' '))
    ) AS lenient_user_id
FROM (SELECT DISTINCT user_name FROM form_posts WHERE user_name IS NOT NULL) p
