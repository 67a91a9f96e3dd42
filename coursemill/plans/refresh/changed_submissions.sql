-- The exported submissions that equal no stored work.
SELECT
    s.*, if(w.user_id IS NULL, 'new', 'changed') AS change_kind,
    w.attachment AS stored_attachment, w.submit_time AS stored_submit_time
FROM submissions_export s
LEFT JOIN student_works w USING (user_id, class_id, activity_id)
WHERE w.user_id IS NULL
    OR s.attachment IS DISTINCT FROM w.attachment
    OR s.submit_time IS DISTINCT FROM w.submit_time
