-- The units that a learner has begun but not passed.
-- uses: unit_progress
SELECT * FROM unit_progress WHERE visited_count > 0 AND visited_count < required_count
