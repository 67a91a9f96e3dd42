-- The page figures of everyone who has posted a form in a class.
-- uses: classes, student_works_report, class_progress, badge_report
WITH requests AS (
    SELECT *, (SELECT min(user_id) FROM stored_users u WHERE u.user_name = p.user_name) AS user_id
    FROM (SELECT DISTINCT user_name, class_id FROM form_posts WHERE user_name IS NOT NULL AND class_id IS NOT NULL) p
),
works AS (
    SELECT
        class_id, user_id, list(activity_id ORDER BY submit_time NULLS FIRST, activity_id) AS work_ids,
        list(submit_rank ORDER BY submit_time NULLS FIRST, activity_id) AS work_ranks
    FROM (SELECT DISTINCT class_id, user_id, activity_id, submit_time, submit_rank FROM student_works_report)
    GROUP BY ALL
)
SELECT
    user_name, class_id, user_id, course_id, class_name, coalesce(work_ids, []) AS work_ids,
    coalesce(work_ranks, []) AS work_ranks, coalesce(completed, 0) AS completed, top_percent,
    coalesce(COLUMNS('^(.*_points|.*_level|medal_count)$'), 0) AS '\1'
FROM (
    FROM requests
    LEFT JOIN classes USING (class_id)
    LEFT JOIN works USING (class_id, user_id)
    LEFT JOIN class_progress USING (class_id, user_id)
    LEFT JOIN badge_report USING (course_id, class_id, user_id)
)
WHERE user_id IS NOT NULL
UNION ALL BY NAME
FROM requests WHERE user_id IS NULL
