-- How far each class has come in each unit.
-- uses: unit_progress
SELECT
    course_id, class_id, unit,
    count(*) AS learners,
    count(*) FILTER (visited_count > 0) AS started,
    count(*) FILTER (visited_count = required_count) AS passed,
    count(*) FILTER (all_so_far) AS passed_through
FROM (
    SELECT *, bool_and(visited_count = required_count)
        OVER (PARTITION BY course_id, class_id, user_id ORDER BY unit) AS all_so_far
    FROM unit_progress
)
GROUP BY course_id, class_id, unit
