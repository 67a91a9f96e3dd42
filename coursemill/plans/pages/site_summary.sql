-- Every row of the home report with figures from the learner's other reports.
-- uses: course_overview, class_progress, student_works_report, badge_report
WITH works AS (
    SELECT
        class_id, user_id, count(*) FILTER (submit_rank = 1) AS first_places,
        count(*) FILTER (solution_count > 0) AS with_solution,
        count(*) FILTER (rtrim(self_check, ' ') <> '') AS self_checked, max(self_check_time) AS last_self_check
    FROM student_works_report
    GROUP BY ALL
)
SELECT
    home.*, top_percent, coalesce(first_places, 0) AS first_places, coalesce(with_solution, 0) AS with_solution,
    coalesce(self_checked, 0) AS self_checked, last_self_check, coalesce(medal_count, 0) AS medal_count
FROM course_overview home
LEFT JOIN class_progress USING (class_id, user_id)
LEFT JOIN works USING (class_id, user_id)
LEFT JOIN badge_report USING (course_id, class_id, user_id)
