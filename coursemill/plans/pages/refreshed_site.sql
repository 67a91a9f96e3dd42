-- The summary of the site, over the tables as the refresh and the posted forms leave them.
-- uses: works_after_posts as student_works, merged_users as stored_users, activities as stored_activities
-- uses: edited_solutions as solutions, site_summary
FROM site_summary
