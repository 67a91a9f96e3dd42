-- Every medal of every learner, with its default name.
-- uses: category_scores, units_passed
SELECT
    course_id, class_id, user_id, category, medal_no::INTEGER AS medal_no,
    CASE category
        WHEN 'online' THEN 'Regular' WHEN 'engagement' THEN 'Keen viewer'
        WHEN 'problem' THEN 'Problem solver' WHEN 'social' THEN 'Team player'
    END || ', grade ' || medal_no AS medal_name
FROM category_scores
JOIN generate_series(1, 10) AS medals (medal_no) ON medal_no < level
UNION ALL
SELECT course_id, class_id, user_id, 'unit', (unit + 1)::INTEGER, 'Unit ' || (unit + 1) || ' completed'
FROM units_passed
WHERE unit BETWEEN 0 AND 10
