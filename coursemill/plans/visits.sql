-- Log rows inside a class that last over five seconds.
SELECT *, entered_ms + 1000 * duration_s AS left_ms
FROM access_log
WHERE class_id IS NOT NULL AND duration_s > 5
