-- Every learner against every unit of their course.
-- uses: visits
WITH required AS (SELECT DISTINCT * FROM syllabus WHERE unit IS NOT NULL AND activity_id IS NOT NULL),
seen AS (SELECT DISTINCT course_id, class_id, user_id, activity_id, true AS visited FROM visits)
SELECT
    course_id, class_id, user_id, unit,
    count(*) AS required_count,
    count(visited) AS visited_count,
    list(activity_id ORDER BY activity_id) FILTER (visited IS NULL) AS missing_ids
FROM (SELECT DISTINCT course_id, class_id, user_id FROM visits)
JOIN required USING (course_id)
LEFT JOIN seen USING (course_id, class_id, user_id, activity_id)
GROUP BY course_id, class_id, user_id, unit
