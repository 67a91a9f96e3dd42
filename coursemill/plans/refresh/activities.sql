-- The stored activities after merging each activity's latest name, other than the placeholder, and type.
WITH logged AS (
    SELECT course_id, activity_id, activity_name, activity_type FROM access_log
    WHERE activity_name IS DISTINCT FROM '[object Object]'
    QUALIFY row_number() OVER (
        PARTITION BY course_id, activity_id
        ORDER BY entered_ms DESC NULLS LAST, activity_name DESC NULLS LAST, activity_type DESC NULLS LAST
    ) = 1
)
SELECT * FROM logged
UNION ALL
SELECT * FROM stored_activities ANTI JOIN logged USING (course_id, activity_id)
