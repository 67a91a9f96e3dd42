-- Works, 'same' answers and solutions per class and assignment.
SELECT *, (SELECT count(*) FROM solutions s WHERE s.activity_id = w.activity_id) AS solution_count
FROM (
    SELECT class_id, activity_id, count(*) AS person_completed, count(*) FILTER (self_check = 'same') AS with_answer
    FROM student_works
    WHERE activity_id IN (SELECT activity_id FROM stored_activities WHERE activity_type = 'assignment')
    GROUP BY ALL
) w
