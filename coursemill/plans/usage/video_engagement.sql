-- Audience and viewing time per video.
-- uses: watch_ratio
SELECT
    course_id, activity_id, count(*) AS views, sum(duration_s)::BIGINT AS total_s,
    count(DISTINCT user_id) AS viewers, count(DISTINCT user_id) FILTER (own_views > 1) AS rewatchers,
    length_s, count(*) FILTER (high_watch) AS high_watch_views,
    median(duration_s) / nullif(length_s, 0) AS median_ratio
FROM (SELECT *, count(*) OVER (PARTITION BY course_id, activity_id, user_id) AS own_views FROM watch_ratio)
GROUP BY course_id, activity_id, length_s
