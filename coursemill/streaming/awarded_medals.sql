-- The award log once the whole log is taken in, without the batch numbers.
-- uses: earned_medals
SELECT * EXCLUDE (medal_name) FROM earned_medals
