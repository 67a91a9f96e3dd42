-- The submitters beyond 1.5 interquartile ranges from their class's quartiles.
-- uses: submitters
SELECT
    class_id, user_id, completed, if(completed < q1, 'low', 'high') AS side,
    if(completed < q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) AS fence
FROM submitters
JOIN (
    SELECT class_id, quantile_cont(completed, 0.25) AS q1, quantile_cont(completed, 0.75) AS q3
    FROM submitters GROUP BY class_id
) USING (class_id)
WHERE completed NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
