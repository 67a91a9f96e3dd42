-- The state of the self-check form of every work.
-- uses: first_solutions
SELECT
    class_id, user_id, activity_id, course_id, user_name, activity_name, editable,
    coalesce(post_text, '') <> '' AS form_offered,
    if(editable, 'same', self_check) AS preset_choice
FROM student_works
JOIN (SELECT *, user_id IN (SELECT user_id FROM user_roles WHERE role_name = 'Admin') AS editable FROM stored_users)
    USING (user_id)
JOIN stored_activities USING (activity_id)
LEFT JOIN first_solutions USING (activity_id)
