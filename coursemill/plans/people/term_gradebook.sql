-- The end-of-term sheet.
-- uses: enrollment, visits
WITH handed_in AS (
    SELECT
        class_id, user_id, count(*) AS works, count(DISTINCT yearweek(submit_time)) AS weeks,
        count(*) FILTER (trim(self_check, ' ') <> '') AS checks
    FROM student_works
    GROUP BY ALL
),
online AS (SELECT class_id, user_id, sum(duration_s)::BIGINT AS seconds FROM visits GROUP BY ALL)
SELECT
    class_id, user_id, real_name, ssid,
    EXISTS (FROM roster r WHERE r.class_id = l.class_id AND r.real_name = u.real_name) AS on_roster,
    coalesce(works, 0) AS completed, coalesce(weeks, 0) AS active_weeks, coalesce(checks, 0) AS self_checked,
    coalesce(seconds, 0) AS online_s
FROM (SELECT class_id, user_id FROM enrollment UNION SELECT class_id, user_id FROM student_works) l
LEFT JOIN stored_users u USING (user_id)
LEFT JOIN handed_in USING (class_id, user_id)
LEFT JOIN online USING (class_id, user_id)
