-- Usage per class, per course and overall.
-- uses: visits
SELECT
    CASE grouping(course_id, class_id) WHEN 0 THEN 'class' WHEN 1 THEN 'course' ELSE 'all' END AS scope,
    course_id, class_id, count(*) AS visits, count(DISTINCT user_id) AS distinct_users,
    sum(duration_s)::BIGINT AS online_s,
    sum(if(activity_type = 'video', duration_s, 0))::BIGINT AS video_s,
    sum(if(activity_type = 'assignment', duration_s, 0))::BIGINT AS assignment_s,
    sum(if(activity_type = 'discussion', duration_s, 0))::BIGINT AS discussion_s,
    sum(if(activity_type IN ('video', 'assignment', 'discussion'), 0, duration_s))::BIGINT AS other_s
FROM visits
GROUP BY ROLLUP (course_id, class_id)
HAVING count(*) > 0
