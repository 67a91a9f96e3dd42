-- Visits with their times as text at UTC+8.
-- uses: visits
SELECT
    course_id, class_id, user_id, activity_id, entered_ms, duration_s, left_ms,
    strftime(epoch_ms(entered_ms) + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S') AS entered_iso,
    strftime(epoch_ms(left_ms) + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S') AS left_iso
FROM visits
