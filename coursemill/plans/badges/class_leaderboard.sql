-- The ten learners with the most points in every class.
-- uses: category_scores
SELECT
    course_id, class_id,
    (row_number() OVER (PARTITION BY course_id, class_id ORDER BY total_points DESC, user_id))::INTEGER AS place,
    user_id, total_points,
    count(*) OVER (PARTITION BY course_id, class_id) AS class_learners
FROM (SELECT course_id, class_id, user_id, sum(points)::BIGINT AS total_points FROM category_scores GROUP BY ALL)
QUALIFY place <= 10
