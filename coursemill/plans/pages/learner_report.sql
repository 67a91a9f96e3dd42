-- The four full reports of everyone who has posted a form in a class.
-- uses: classes, student_works_report, class_progress, earned_medals, score_messages
WITH requests AS (
    SELECT user_name, class_id, user_id, class_name, course_id
    FROM (SELECT DISTINCT user_name, class_id FROM form_posts WHERE class_id IS NOT NULL)
    JOIN (SELECT user_name, min(user_id) AS user_id FROM stored_users GROUP BY ALL) USING (user_name)
    LEFT JOIN classes USING (class_id)
),
without_course AS (SELECT * EXCLUDE (course_id) FROM requests)
SELECT
    report, user_name, class_id, user_id, class_name, course_id, activity_id, activity_name, submit_time, self_check,
    self_check_time, person_completed, submit_rank, solution_count, completed, top_percent, label, peak_density,
    category, medal_no, medal_name, points, level, time_part, visit_part, rewatch_part, message
FROM (
    SELECT 'works' AS report, * FROM without_course JOIN student_works_report USING (class_id, user_id)
    UNION ALL BY NAME
    SELECT
        'progress' AS report, r.*, coalesce(completed, 0) AS completed, top_percent,
        coalesce(label, 'You haven''t accomplished anything yet!') AS label,
        (SELECT max(peak_density) FROM class_progress p WHERE p.class_id = r.class_id) AS peak_density
    FROM without_course r LEFT JOIN class_progress USING (class_id, user_id)
    UNION ALL BY NAME
    SELECT 'medals' AS report, * FROM requests JOIN earned_medals USING (course_id, class_id, user_id)
    UNION ALL BY NAME
    SELECT 'messages' AS report, * FROM requests JOIN score_messages USING (course_id, class_id, user_id)
)
