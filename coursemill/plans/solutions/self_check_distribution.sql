-- The number of each non-blank answer per activity.
SELECT activity_id, self_check, count(*) AS answers FROM student_works WHERE trim(self_check, ' ') <> '' GROUP BY ALL
