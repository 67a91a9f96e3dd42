-- The solution with the lowest id of each activity.
SELECT * FROM solutions QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY solution_id) = 1
