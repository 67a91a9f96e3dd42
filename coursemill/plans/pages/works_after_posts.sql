-- The stored works after the refresh, with the self-checks that the refreshed users have posted.
-- uses: merged_users as stored_users, merged_works as student_works, applied_self_checks
SELECT user_id, class_id, activity_id, attachment, content_text, submit_time, a.self_check, a.self_check_time
FROM student_works JOIN applied_self_checks a USING (user_id, class_id, activity_id)
