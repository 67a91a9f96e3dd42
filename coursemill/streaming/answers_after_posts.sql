-- The number of each non-blank answer per activity once all posts are applied.
-- uses: applied_self_checks
SELECT activity_id, self_check, count(*) AS answers
FROM applied_self_checks
WHERE trim(self_check, ' ') <> ''
GROUP BY ALL
