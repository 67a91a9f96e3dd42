-- The nine engagement measures of every learner.
-- uses: visits_with_length
SELECT
    course_id, class_id, user_id,
    count(*) FILTER (activity_type = 'video') AS video_views,
    coalesce(sum(duration_s) FILTER (activity_type = 'video'), 0)::BIGINT AS video_s,
    count(DISTINCT activity_id) FILTER (activity_type = 'video' AND alike >= 2) AS rewatched_videos,
    count(*) FILTER (activity_type = 'video' AND high_watch) AS high_watch_views,
    sum(duration_s)::BIGINT AS online_s,
    count(*) FILTER (activity_type = 'assignment') AS assignment_visits,
    coalesce(sum(duration_s) FILTER (activity_type = 'assignment'), 0)::BIGINT AS assignment_s,
    count(*) FILTER (activity_type = 'discussion') AS discussion_visits,
    coalesce(sum(duration_s) FILTER (activity_type = 'discussion'), 0)::BIGINT AS discussion_s
FROM (
    SELECT *, count(*) OVER (PARTITION BY course_id, class_id, user_id, activity_id, activity_type) AS alike
    FROM visits_with_length
)
GROUP BY course_id, class_id, user_id
