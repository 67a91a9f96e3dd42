-- What a first refresh does to each of the six tables.
-- uses: merged_users, merged_works, courses, activities, classes, enrollment
WITH counts (table_name, rows_before, updated, rows_after) AS (
    SELECT 'users', (SELECT count(*) FROM stored_users), count(*) FILTER (action = 'updated'), count(*)
    FROM merged_users
    UNION ALL
    SELECT 'student_works', (SELECT count(*) FROM student_works), count(*) FILTER (action = 'updated'), count(*)
    FROM merged_works
    UNION ALL
    SELECT
        'activities', count(s.course_id),
        count(s.course_id) FILTER (
            a.activity_name IS DISTINCT FROM s.activity_name OR a.activity_type IS DISTINCT FROM s.activity_type
        ),
        count(*)
    FROM activities a LEFT JOIN stored_activities s USING (course_id, activity_id)
    UNION ALL SELECT 'courses', 0, 0, count(*) FROM courses
    UNION ALL SELECT 'classes', 0, 0, count(*) FROM classes
    UNION ALL SELECT 'enrollment', 0, 0, count(*) FROM enrollment
)
SELECT table_name, rows_before, rows_after - rows_before AS inserted, updated, rows_after FROM counts
