-- The exported submissions that fail a check, with the first reason that applies.
-- uses: courses, activities, classes, enrollment
SELECT * FROM (
    SELECT s.*, CASE
        WHEN k.class_id IS NULL THEN 'unknown_class'
        WHEN k.course_id NOT IN (SELECT course_id FROM courses) THEN 'unknown_course'
        WHEN NOT EXISTS (FROM enrollment e WHERE e.class_id = s.class_id AND e.user_id = s.user_id)
            THEN 'not_enrolled'
        WHEN NOT EXISTS (FROM activities a WHERE a.course_id = k.course_id AND a.activity_id = s.activity_id)
            THEN 'foreign_activity'
        END AS reason
    FROM submissions_export s
    LEFT JOIN classes k ON k.class_id = s.class_id
)
WHERE reason IS NOT NULL
