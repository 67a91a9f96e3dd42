-- Each course with its latest name other than the placeholder.
SELECT course_id, course_name FROM access_log
WHERE course_name IS DISTINCT FROM 'undefined'
QUALIFY row_number() OVER (
    PARTITION BY course_id ORDER BY entered_ms DESC NULLS LAST, course_name DESC NULLS LAST
) = 1
