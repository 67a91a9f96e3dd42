-- The stored works once all exports are taken in.
-- uses: merged_works
SELECT * EXCLUDE (action) FROM merged_works
