-- Visits and exact distinct users per course and month at UTC+8, with totals over either and over both.
-- uses: visits
SELECT course_id, visit_month, count(*) AS visits, count(DISTINCT user_id) AS users
FROM (SELECT *, strftime(epoch_ms(entered_ms) + INTERVAL 8 HOUR, '%Y-%m') AS visit_month FROM visits)
WHERE visit_month IS NOT NULL
GROUP BY CUBE (course_id, visit_month)
HAVING count(*) > 0
