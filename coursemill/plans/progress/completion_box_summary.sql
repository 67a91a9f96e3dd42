-- The box plot of each class.
-- uses: submitters, completion_outliers
SELECT
    class_id, n AS submitters, greatest(lo, q1 - 1.5 * (q3 - q1)) AS whisker_low, q1, median, q3,
    least(hi, q3 + 1.5 * (q3 - q1)) AS whisker_high,
    (SELECT count(*) FROM completion_outliers o WHERE o.class_id = box.class_id) AS outliers
FROM (
    SELECT
        class_id, count(*) AS n, min(completed) AS lo, max(completed) AS hi, quantile_cont(completed, 0.25) AS q1,
        quantile_cont(completed, 0.5) AS median, quantile_cont(completed, 0.75) AS q3
    FROM submitters
    GROUP BY class_id
) box
