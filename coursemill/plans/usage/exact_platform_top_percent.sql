-- Each user's online time and the exact share of users who have more.
-- uses: visits
SELECT *, 100 * (rank() OVER (ORDER BY online_s DESC) - 1) / (count(*) OVER () + 1) AS top_percent
FROM (SELECT user_id, sum(duration_s)::BIGINT AS online_s FROM visits GROUP BY user_id)
