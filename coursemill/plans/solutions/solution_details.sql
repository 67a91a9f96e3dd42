-- Each activity with the text of its first solution.
-- uses: first_solutions
SELECT
    course_id, activity_id, activity_name,
    if(solution_id IS NULL, '', s.post_text) AS post_text,
    coalesce(s.post_text, '') <> '' AS has_solution
FROM stored_activities
LEFT JOIN first_solutions s USING (activity_id)
