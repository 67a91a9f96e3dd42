-- Summed and covered time, from how many visits are open between each entry or exit and the next.
-- uses: visits
WITH edges AS (
    SELECT course_id, class_id, user_id, entered_ms AS at_ms, 1 AS step FROM visits WHERE entered_ms IS NOT NULL
    UNION ALL
    SELECT course_id, class_id, user_id, left_ms, -1 FROM visits WHERE entered_ms IS NOT NULL
),
stretches AS (
    SELECT *, sum(step) OVER in_time AS open_visits, lead(at_ms) OVER in_time - at_ms AS length_ms
    FROM edges
    WINDOW in_time AS (PARTITION BY course_id, class_id, user_id ORDER BY at_ms)
)
SELECT
    course_id, class_id, user_id,
    sum(length_ms * open_visits)::BIGINT AS summed_ms,
    (sum(length_ms) FILTER (open_visits > 0))::BIGINT AS covered_ms,
    summed_ms // 1800000 AS summed_points, covered_ms // 1800000 AS covered_points
FROM stretches
GROUP BY course_id, class_id, user_id
