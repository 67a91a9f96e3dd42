-- The stored rows whose key the platform no longer exports, with the works that they affect.
WITH works AS (SELECT *, rtrim(self_check, ' ') <> '' AS is_checked FROM student_works)
SELECT
    'users' AS table_name, NULL::BIGINT AS course_id, NULL::BIGINT AS class_id, NULL::BIGINT AS activity_id, user_id,
    count(w.user_id) AS works, count(*) FILTER (is_checked) AS self_checked
FROM (FROM stored_users ANTI JOIN users_export USING (user_id)) LEFT JOIN works w USING (user_id)
GROUP BY user_id
UNION ALL
SELECT 'activities', course_id, NULL, activity_id, NULL, count(w.user_id), count(*) FILTER (is_checked)
FROM (FROM stored_activities ANTI JOIN access_log USING (course_id, activity_id)) LEFT JOIN works w USING (activity_id)
GROUP BY course_id, activity_id
UNION ALL
SELECT 'student_works', NULL, class_id, activity_id, user_id, 1, if(is_checked, 1, 0)
FROM works ANTI JOIN submissions_export USING (user_id, class_id, activity_id)
