-- All visit durations per course and activity type, in order.
-- uses: visits
SELECT course_id, activity_type, list(duration_s ORDER BY duration_s) AS durations
FROM visits
WHERE activity_type IS NOT NULL
GROUP BY course_id, activity_type
