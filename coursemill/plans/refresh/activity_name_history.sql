-- The runs of equal names of each activity.
WITH instants AS (
    SELECT course_id, activity_id, entered_ms, max(activity_name) AS activity_name
    FROM access_log
    WHERE entered_ms IS NOT NULL AND activity_name <> '[object Object]'
    GROUP BY course_id, activity_id, entered_ms
),
renames AS (
    SELECT * FROM instants
    QUALIFY activity_name IS DISTINCT FROM
        lag(activity_name) OVER (PARTITION BY course_id, activity_id ORDER BY entered_ms)
)
SELECT
    course_id, activity_id, row_number() OVER in_time AS version_no, activity_name,
    entered_ms AS valid_from_ms, lead(entered_ms) OVER in_time AS valid_to_ms
FROM renames
WINDOW in_time AS (PARTITION BY course_id, activity_id ORDER BY entered_ms)
