-- The four refreshed tables as one listing.
-- uses: courses, activities, classes, enrollment
SELECT table_name, course_id, class_id, activity_id, user_id, name, activity_type FROM (
    SELECT 'courses' AS table_name, course_id, course_name AS name FROM courses
    UNION ALL BY NAME
    SELECT 'activities' AS table_name, course_id, activity_id, activity_name AS name, activity_type FROM activities
    UNION ALL BY NAME
    SELECT 'classes' AS table_name, course_id, class_id, class_name AS name FROM classes
    UNION ALL BY NAME
    SELECT 'enrollment' AS table_name, class_id, user_id FROM enrollment
)
