-- Visits with the greatest length listed for their activity.
-- uses: visits
SELECT v.*, l.length_s, coalesce(2 * v.duration_s > l.length_s, false) AS high_watch
FROM visits v
LEFT JOIN (SELECT activity_id, max(length_s) AS length_s FROM video_lengths GROUP BY ALL) l USING (activity_id)
