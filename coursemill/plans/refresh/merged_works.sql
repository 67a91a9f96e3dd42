-- The stored works after merging the last version of each valid submission.
-- uses: courses, activities, classes, enrollment
WITH incoming AS (
    SELECT s.* FROM submissions_export s
    JOIN classes USING (class_id)
    JOIN courses USING (course_id)
    JOIN activities USING (course_id, activity_id)
    JOIN enrollment USING (class_id, user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, class_id, activity_id ORDER BY submit_time DESC NULLS LAST, attachment DESC NULLS LAST
    ) = 1
),
changed AS (
    SELECT * FROM incoming
    EXCEPT
    SELECT user_id, class_id, activity_id, attachment, submit_time FROM student_works
)
SELECT
    c.user_id, c.class_id, c.activity_id, c.attachment, w.content_text, c.submit_time, w.self_check,
    w.self_check_time, if(w.user_id IS NULL, 'inserted', 'updated') AS action
FROM changed c
LEFT JOIN student_works w USING (user_id, class_id, activity_id)
UNION ALL
SELECT *, 'unchanged' FROM student_works ANTI JOIN changed USING (user_id, class_id, activity_id)
