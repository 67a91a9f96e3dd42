-- Each activity of a known course with its first solution.
-- uses: courses, first_solutions
SELECT course_id, activity_id, course_name, activity_name, solution_id, post_text AS draft_text
FROM stored_activities
JOIN courses USING (course_id)
LEFT JOIN first_solutions USING (activity_id)
