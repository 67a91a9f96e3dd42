-- Per class and category, the rank correlation of the learners' points with the work they handed in.
-- uses: category_scores, submitters
WITH learners AS (
    SELECT course_id, class_id, category, points, coalesce(completed, 0) AS completed
    FROM category_scores LEFT JOIN submitters USING (class_id, user_id)
),
ranked AS (
    SELECT
        course_id, class_id, category,
        (rank() OVER by_points + count(*) OVER by_points) / 2 AS points_place,
        (rank() OVER by_work + count(*) OVER by_work) / 2 AS work_place
    FROM learners
    WINDOW
        by_points AS (PARTITION BY course_id, class_id, category ORDER BY points),
        by_work AS (PARTITION BY course_id, class_id, category ORDER BY completed)
)
SELECT * REPLACE (CASE WHEN abs(correlation) <= 1e-9 THEN 0 WHEN isfinite(correlation) THEN correlation END AS correlation)
FROM (
    SELECT course_id, class_id, category, count(*) AS learners, corr(points_place, work_place) AS correlation
    FROM ranked
    GROUP BY ALL
)
