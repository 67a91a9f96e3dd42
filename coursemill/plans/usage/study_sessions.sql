-- Sittings parted by over half an hour of inactivity.
-- uses: visits
WITH marked AS (
    SELECT *, coalesce(entered_ms - max(left_ms) OVER earlier > 1800000, true) AS opens
    FROM visits
    WHERE entered_ms IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY course_id, class_id, user_id ORDER BY entered_ms
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    course_id, class_id, user_id, session_no, min(entered_ms) AS start_ms, max(left_ms) AS end_ms,
    count(*) AS visits, count(DISTINCT activity_id) AS activities, sum(duration_s)::BIGINT AS total_s
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY course_id, class_id, user_id ORDER BY entered_ms) AS session_no
    FROM marked
)
GROUP BY ALL
