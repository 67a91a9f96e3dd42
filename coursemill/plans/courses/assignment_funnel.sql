-- Openings, works and self-checks per class and assignment.
-- uses: visits
SELECT
    class_id, activity_id,
    coalesce(sum(o.n), 0)::BIGINT AS openings,
    count(o.user_id) AS opened,
    count(w.user_id) AS submitted,
    count(*) FILTER (w.user_id IS NULL) AS opened_only,
    count(*) FILTER (o.user_id IS NULL) AS submitted_only,
    count(*) FILTER (trim(self_check, ' ') <> '') AS self_checked
FROM (
    SELECT user_id, class_id, activity_id, count(*) AS n FROM visits WHERE activity_type = 'assignment' GROUP BY ALL
) o
FULL JOIN student_works w USING (user_id, class_id, activity_id)
GROUP BY class_id, activity_id
