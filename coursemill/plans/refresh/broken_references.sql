-- The users and activities that stored rows name but that are not stored.
SELECT table_name, column_name, missing_id, count(*) AS affected
FROM (
    SELECT 'student_works' AS table_name, 'user_id' AS column_name, user_id AS missing_id
    FROM student_works ANTI JOIN stored_users USING (user_id)
    UNION ALL
    SELECT 'user_roles', 'user_id', user_id FROM user_roles ANTI JOIN stored_users USING (user_id)
    UNION ALL
    SELECT 'student_works', 'activity_id', activity_id
    FROM student_works ANTI JOIN stored_activities USING (activity_id)
    UNION ALL
    SELECT 'solutions', 'activity_id', activity_id FROM solutions ANTI JOIN stored_activities USING (activity_id)
)
GROUP BY ALL
