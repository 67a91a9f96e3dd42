-- The Gaussian kernel density of each class at 200 points.
-- uses: submitters
WITH shapes AS (
    SELECT class_id, min(completed) AS lo, max(completed) AS hi, stddev_samp(completed) * pow(count(*), -0.2) AS h
    FROM submitters
    GROUP BY class_id
    HAVING lo < hi
),
points AS (
    SELECT class_id, h, i::INTEGER AS point_no, lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS x
    FROM shapes, range(200) AS grid (i)
),
curves AS (
    SELECT class_id, point_no, x, avg(exp(-pow((x - completed) / h, 2) / 2) / h) / sqrt(2 * pi()) AS height
    FROM points JOIN submitters USING (class_id)
    GROUP BY ALL
)
SELECT
    class_id, point_no, x, if(height < 1e-300, 0, height) AS density,
    point_no = min(point_no) FILTER (top - height <= 1e-9 * top) OVER (PARTITION BY class_id) AS is_peak
FROM (SELECT *, max(height) OVER (PARTITION BY class_id) AS top FROM curves)
