-- Every user whom the log shows in a class.
SELECT DISTINCT class_id, user_id FROM access_log WHERE class_id IS NOT NULL
