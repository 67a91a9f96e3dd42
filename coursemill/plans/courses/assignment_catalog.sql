-- Each assignment's number of solutions.
SELECT course_id, activity_id, activity_name, count(solution_id) AS solution_count
FROM stored_activities
LEFT JOIN solutions USING (activity_id)
WHERE activity_type = 'assignment'
GROUP BY ALL
