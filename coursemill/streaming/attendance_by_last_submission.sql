-- Works per learner and ISO week, each in the week of its last submission.
SELECT
    class_id, user_id, isoyear(last_time)::INTEGER AS iso_year, week(last_time)::INTEGER AS iso_week,
    count(*) AS submissions
FROM (SELECT user_id, class_id, activity_id, max(submit_time) AS last_time FROM submissions_export GROUP BY ALL)
WHERE class_id IS NOT NULL AND last_time IS NOT NULL
GROUP BY ALL
