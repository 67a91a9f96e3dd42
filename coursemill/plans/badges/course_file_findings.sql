-- Watched videos without one good length, and syllabus entries that cannot lead to a medal.
-- uses: visits
SELECT * FROM (
    SELECT
        CASE WHEN count(user_id) = 0 THEN 'never_visited' WHEN unit NOT BETWEEN 0 AND 10 THEN 'unit_without_medal' END
            AS finding,
        course_id, activity_id, unit, count(user_id) AS visits
    FROM (SELECT DISTINCT * FROM syllabus WHERE unit IS NOT NULL AND activity_id IS NOT NULL)
    LEFT JOIN visits USING (course_id, activity_id)
    GROUP BY course_id, activity_id, unit
    UNION ALL
    SELECT
        (
            SELECT CASE
                WHEN count(length_s) = 0 THEN 'no_length'
                WHEN max(length_s) <= 0 THEN 'zero_length'
                WHEN count(DISTINCT length_s) > 1 THEN 'conflicting_lengths'
            END
            FROM video_lengths l WHERE l.activity_id = v.activity_id
        ),
        course_id, activity_id, NULL, views
    FROM (SELECT course_id, activity_id, count(*) AS views FROM visits WHERE activity_type = 'video' GROUP BY ALL) v
)
WHERE finding IS NOT NULL
