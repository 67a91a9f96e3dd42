-- The number of works of each submitter in each class.
SELECT class_id, user_id, count(*) AS completed FROM student_works GROUP BY ALL
