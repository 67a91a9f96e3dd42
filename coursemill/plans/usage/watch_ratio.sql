-- Each view's share of the video's length.
-- uses: visits_with_length
SELECT
    course_id, class_id, user_id, activity_id, entered_ms, duration_s, length_s,
    duration_s / nullif(length_s, 0) AS ratio, high_watch
FROM visits_with_length
WHERE activity_type = 'video'
