-- The first entry time at which a learner's visits so far give each level.
-- uses: visits_with_length
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY course_id, class_id, user_id, activity_id, activity_type ORDER BY entered_ms
    ) AS nth
    FROM visits_with_length
    WHERE entered_ms IS NOT NULL
),
progress AS (
    SELECT
        course_id, class_id, user_id, entered_ms,
        (sum(duration_s) OVER so_far // 1800) / 10 AS online,
        (sum(if(activity_type = 'video', duration_s + if(nth = 2, 1200, 0) + if(high_watch, 600, 0), 0))
            OVER so_far // 600) / 30 AS engagement,
        (sum(if(activity_type = 'assignment', duration_s + 1800, 0)) OVER so_far // 600) / 40 AS problem,
        (sum(if(activity_type = 'discussion', duration_s + 300, 0)) OVER so_far // 300) / 3 AS social
    FROM numbered
    WINDOW so_far AS (PARTITION BY course_id, class_id, user_id ORDER BY entered_ms)
)
SELECT course_id, class_id, user_id, category, level, min(entered_ms) AS reached_ms
FROM (UNPIVOT progress ON online, engagement, problem, social INTO NAME category VALUE gaps)
JOIN generate_series(1, 11) AS levels (level) ON level <= round_even(gaps, 0)
GROUP BY ALL
