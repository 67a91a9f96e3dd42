-- Active users per course, starting week and later week at UTC+8.
-- uses: visits
WITH dated AS (
    SELECT course_id, user_id, date_trunc('week', epoch_ms(entered_ms) + INTERVAL 8 HOUR)::DATE AS monday
    FROM visits
    WHERE entered_ms IS NOT NULL
),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY course_id, cohort_week) AS cohort_users
    FROM (SELECT course_id, user_id, min(monday) AS cohort_week FROM dated GROUP BY ALL)
)
SELECT
    course_id, cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retained_share
FROM dated JOIN cohorts USING (course_id, user_id)
GROUP BY course_id, cohort_week, monday, cohort_users
