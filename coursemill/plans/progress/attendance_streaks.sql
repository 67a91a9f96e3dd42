-- Each learner's runs of consecutive weeks with a work.
WITH weeks AS (
    SELECT *, lag(monday) OVER (PARTITION BY class_id, user_id ORDER BY monday) IS DISTINCT FROM monday - 7 AS opens
    FROM (
        SELECT DISTINCT class_id, user_id, date_trunc('week', submit_time)::DATE AS monday
        FROM student_works WHERE submit_time IS NOT NULL
    )
),
runs AS (
    SELECT class_id, user_id, began, count(*) AS n
    FROM (
        SELECT *, max(monday) FILTER (opens) OVER (PARTITION BY class_id, user_id ORDER BY monday) AS began FROM weeks
    )
    GROUP BY ALL
)
SELECT
    class_id, user_id, sum(n)::BIGINT AS active_weeks, count(*) AS streaks, max(n) AS longest_weeks,
    first(began ORDER BY n DESC, began) AS longest_start
FROM runs
GROUP BY ALL
