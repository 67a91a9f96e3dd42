-- Each work's place among those for the same class and activity.
SELECT
    class_id, user_id, activity_id, course_id, activity_name, submit_time, self_check, self_check_time,
    person_completed, submit_rank,
    (SELECT count(*) FROM solutions s WHERE s.activity_id = a.activity_id) AS solution_count
FROM (
    SELECT
        *, count(*) OVER (PARTITION BY class_id, activity_id) AS person_completed,
        row_number() OVER (PARTITION BY class_id, activity_id ORDER BY submit_time NULLS FIRST, user_id) AS submit_rank
    FROM student_works
)
JOIN stored_activities a USING (activity_id)
