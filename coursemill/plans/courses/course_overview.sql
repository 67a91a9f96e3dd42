-- Each stored user's classes with their completion rate.
-- uses: courses, classes, enrollment
SELECT *, round(100 * completed / activity_count)::BIGINT AS completion_rate
FROM (
    SELECT
        user_id, class_id, user_name, course_id, course_name || '- ' || class_name AS full_class_name,
        (SELECT nullif(count(*), 0) FROM stored_activities a WHERE a.course_id = c.course_id) AS activity_count,
        (SELECT count(*) FROM student_works w WHERE w.user_id = e.user_id AND w.class_id = e.class_id) AS completed
    FROM enrollment e
    JOIN stored_users USING (user_id)
    JOIN classes USING (class_id)
    JOIN courses c USING (course_id)
)
