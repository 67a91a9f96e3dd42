-- Each dated work against the learner's earlier visits.
-- uses: visits
SELECT
    w.user_id, w.class_id, w.activity_id,
    count(*) FILTER (v.activity_id = w.activity_id) AS visits_before,
    coalesce(sum(duration_s) FILTER (v.activity_id = w.activity_id), 0)::BIGINT AS seconds_before,
    (max([entered_ms, v.activity_id]) FILTER (activity_type = 'video'))[2] AS last_video_id,
    max(entered_ms) FILTER (activity_type = 'video') AS last_video_ms
FROM student_works w
LEFT JOIN visits v
    ON v.user_id = w.user_id AND v.class_id = w.class_id AND epoch_ms(entered_ms) <= submit_time - INTERVAL 8 HOUR
WHERE submit_time IS NOT NULL
GROUP BY w.user_id, w.class_id, w.activity_id
