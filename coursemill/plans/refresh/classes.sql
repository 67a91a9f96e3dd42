-- Each class with its latest course and name.
SELECT class_id, course_id, class_name FROM access_log
WHERE class_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY class_id ORDER BY entered_ms DESC NULLS LAST, course_id DESC, class_name DESC NULLS LAST
) = 1
