-- Each distinct roster row with its number of active namesakes.
-- uses: active_students
SELECT
    class_id, student_no, real_name, if(count(user_id) > 0, 'both', 'left_only') AS status,
    count(user_id) AS matches
FROM (SELECT DISTINCT * FROM roster)
LEFT JOIN active_students USING (class_id, real_name)
GROUP BY class_id, student_no, real_name
