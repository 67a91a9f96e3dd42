-- The stored users with a work, per class.
SELECT DISTINCT class_id, u.* FROM student_works JOIN stored_users u USING (user_id)
