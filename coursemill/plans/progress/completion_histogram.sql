-- The submitters of each class in twenty bins.
-- uses: submitters
SELECT
    class_id, bin_no, lo + (bin_no - 1) * (hi - lo) / 20 AS bin_low, lo + bin_no * (hi - lo) / 20 AS bin_high,
    count(*) AS submitters
FROM (
    SELECT *, CASE
        WHEN lo = hi THEN 1 WHEN completed = hi THEN 20 ELSE 20 * (completed - lo) // (hi - lo) + 1
        END::INTEGER AS bin_no
    FROM submitters
    JOIN (SELECT class_id, min(completed) AS lo, max(completed) AS hi FROM submitters GROUP BY ALL) USING (class_id)
)
GROUP BY ALL
