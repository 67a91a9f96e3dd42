-- Assignments without a usable solution, by the number of works that wait for one.
-- uses: first_solutions
SELECT *, (row_number() OVER (PARTITION BY course_id ORDER BY waiting DESC, activity_id))::INTEGER AS priority
FROM (
    SELECT
        course_id, activity_id, if(solution_id IS NULL, 'missing', 'empty') AS reason,
        count(*) AS waiting, min(submit_time) AS waiting_since
    FROM stored_activities
    JOIN student_works USING (activity_id)
    LEFT JOIN first_solutions USING (activity_id)
    WHERE activity_type = 'assignment'
        AND coalesce(post_text, '') = ''
        AND trim(coalesce(self_check, ''), ' ') = ''
    GROUP BY ALL
)
