-- Statistics of visit durations per learner and kind.
-- uses: visits
SELECT
    course_id, class_id, user_id, activity_type,
    count(*) AS visits, avg(duration_s) AS mean_s, stddev_samp(duration_s) AS stddev_s, min(duration_s) AS min_s,
    quantile_cont(duration_s, 0.25) AS q1_s, quantile_cont(duration_s, 0.5) AS median_s,
    quantile_cont(duration_s, 0.75) AS q3_s, max(duration_s) AS max_s
FROM visits
WHERE activity_type IN ('video', 'assignment', 'discussion')
GROUP BY ALL
