-- The thirteen checks on the three exports.
WITH log_checks AS (
    SELECT
        'access_log' AS table_name, count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM access_log)) AS repeated_rows,
        count(*) FILTER (course_name = 'undefined') AS placeholder_course,
        count(*) FILTER (activity_name = '[object Object]') AS placeholder_activity,
        count(*) FILTER (coalesce(duration_s, 0) <= 5) AS short_visit,
        count(*) - count(class_id) AS no_class,
        count(*) - count(entered_ms) AS no_time
    FROM access_log
),
distinct_users AS (SELECT DISTINCT * FROM users_export),
user_checks AS (
    SELECT
        'users_export' AS table_name, count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM distinct_users) AS repeated_rows,
        count(*) - count(user_name) AS no_user_name,
        (SELECT count(*) FROM (SELECT 1 FROM distinct_users GROUP BY user_id HAVING count(*) > 1)) AS conflicting_keys
    FROM users_export
),
distinct_submissions AS (SELECT DISTINCT * FROM submissions_export),
submission_checks AS (
    SELECT
        'submissions_export' AS table_name, count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM distinct_submissions) AS repeated_rows,
        count(*) - count(class_id) AS no_class,
        count(*) - count(submit_time) AS no_time,
        (
            SELECT count(*)
            FROM (SELECT 1 FROM distinct_submissions GROUP BY user_id, class_id, activity_id HAVING count(*) > 1)
        ) AS conflicting_keys
    FROM submissions_export
),
checks AS (FROM log_checks UNION ALL BY NAME FROM user_checks UNION ALL BY NAME FROM submission_checks)
SELECT table_name, check_name, affected, total_rows
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE affected)
