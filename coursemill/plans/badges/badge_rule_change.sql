-- Learners by their level under the default rules and under the trial rules.
-- uses: learner_features, category_scores
SELECT
    course_id, category, level AS default_level,
    round_even(CASE category
        WHEN 'online' THEN (online_s // 1200) / 10
        WHEN 'engagement' THEN (video_s // 900 + rewatched_videos + 3 * high_watch_views) / 30
        WHEN 'problem' THEN (2 * assignment_visits + assignment_s // 300) / 40
        WHEN 'social' THEN (2 * discussion_visits + discussion_s // 600) / 10
    END, 0)::BIGINT AS trial_level,
    count(*) AS learners
FROM category_scores
JOIN learner_features USING (course_id, class_id, user_id)
GROUP BY ALL
