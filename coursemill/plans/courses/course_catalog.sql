-- Each course's numbers of assignments and solutions.
-- uses: courses
SELECT
    course_id, course_name,
    count(DISTINCT activity_id) FILTER (activity_type = 'assignment') AS assignment_count,
    count(solution_id) AS solution_count
FROM courses
LEFT JOIN stored_activities USING (course_id)
LEFT JOIN solutions USING (activity_id)
GROUP BY course_id, course_name
