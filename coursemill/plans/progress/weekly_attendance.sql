-- Works per learner and ISO week.
SELECT
    class_id, user_id, isoyear(submit_time)::INTEGER AS iso_year, week(submit_time)::INTEGER AS iso_week,
    count(*) AS submissions
FROM student_works
WHERE submit_time IS NOT NULL
GROUP BY ALL
