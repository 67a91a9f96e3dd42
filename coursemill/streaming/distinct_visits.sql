-- Each visit once, whatever names it was exported with.
SELECT DISTINCT user_id, course_id, class_id, activity_id, entered_ms, duration_s FROM access_log
