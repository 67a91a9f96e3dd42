-- Visits, learners and online time per class and day at UTC+8.
-- uses: visits
SELECT
    class_id, (epoch_ms(entered_ms) + INTERVAL 8 HOUR)::DATE AS visit_date, count(*) AS visits,
    count(DISTINCT user_id) AS learners, sum(duration_s)::BIGINT AS online_s
FROM visits
WHERE entered_ms IS NOT NULL
GROUP BY ALL
