-- Every score with the default line that explains it.
-- uses: category_scores
SELECT *, CASE category
    WHEN 'online' THEN format('User {} has {} online points and is at level {}.', user_id, points, level)
    WHEN 'engagement' THEN
        format('User {} has {} engagement points and is at level {}: ', user_id, points, level)
        || format('{} for video time, {} for rewatching and {} for long views.', time_part, rewatch_part, visit_part)
    WHEN 'problem' THEN
        format('User {} has {} problem-solving points and is at level {}: ', user_id, points, level)
        || format('{} for opening assignments and {} for time spent on them.', visit_part, time_part)
    WHEN 'social' THEN
        format('User {} has {} social points and is at level {}: ', user_id, points, level)
        || format('{} for opening discussions and {} for time spent in them.', visit_part, time_part)
    END AS message
FROM category_scores
