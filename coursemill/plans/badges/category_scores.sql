-- Points, level and parts of every learner in each of the four categories.
-- uses: learner_features
WITH parts (course_id, class_id, user_id, category, gap, time_part, visit_part, rewatch_part) AS (
    SELECT course_id, class_id, user_id, 'online', 10, online_s // 1800, NULL::BIGINT, NULL::BIGINT
    FROM learner_features
    UNION ALL
    SELECT course_id, class_id, user_id, 'engagement', 30, video_s // 600, high_watch_views, 2 * rewatched_videos
    FROM learner_features
    UNION ALL
    SELECT course_id, class_id, user_id, 'problem', 40, assignment_s // 600, 3 * assignment_visits, NULL
    FROM learner_features
    UNION ALL
    SELECT course_id, class_id, user_id, 'social', 3, discussion_s // 300, discussion_visits, NULL
    FROM learner_features
)
SELECT
    course_id, class_id, user_id, category,
    time_part + coalesce(visit_part, 0) + coalesce(rewatch_part, 0) AS points,
    round_even(points / gap, 0)::BIGINT AS level,
    time_part, visit_part, rewatch_part
FROM parts
