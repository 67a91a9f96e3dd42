-- The assignments of each enrolment that have no work.
-- uses: classes, enrollment
SELECT
    class_id, user_id, activity_id, course_id, activity_name,
    (SELECT count(*) FROM student_works w WHERE w.class_id = e.class_id AND w.activity_id = a.activity_id)
        AS classmates_done
FROM enrollment e
JOIN classes USING (class_id)
JOIN stored_activities a USING (course_id)
WHERE activity_type = 'assignment' AND NOT EXISTS (
    FROM student_works w WHERE w.user_id = e.user_id AND w.class_id = e.class_id AND w.activity_id = a.activity_id
)
