-- Each learner's standing in the class.
-- uses: submitters, enrollment, completion_density
WITH ranked AS (
    SELECT *, round_even(
        100 * (row_number() OVER (PARTITION BY class_id ORDER BY completed DESC, user_id) - 1)
        / (count(*) OVER (PARTITION BY class_id) + 1), 0
    )::BIGINT AS top_percent
    FROM submitters
)
SELECT
    class_id, user_id, coalesce(ranked.completed, 0) AS completed, top_percent,
    coalesce('You are in top ' || top_percent || '%!', 'You haven''t accomplished anything yet!') AS label,
    peak_density
FROM (SELECT class_id, user_id FROM enrollment UNION SELECT class_id, user_id FROM submitters)
LEFT JOIN ranked USING (class_id, user_id)
LEFT JOIN (SELECT class_id, max(density) AS peak_density FROM completion_density GROUP BY ALL) USING (class_id)
