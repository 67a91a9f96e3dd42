-- The activities that each unit requires and that each learner has visited.
-- uses: visits
SELECT
    'required' AS set_kind, course_id, unit, NULL::BIGINT AS class_id, NULL::BIGINT AS user_id,
    list_sort(list(DISTINCT activity_id)) AS activity_ids, count(DISTINCT activity_id) AS activity_count
FROM syllabus
WHERE unit IS NOT NULL AND activity_id IS NOT NULL
GROUP BY course_id, unit
UNION ALL
SELECT
    'visited', course_id, NULL, class_id, user_id,
    list_sort(list(DISTINCT activity_id)), count(DISTINCT activity_id)
FROM visits
GROUP BY course_id, class_id, user_id
