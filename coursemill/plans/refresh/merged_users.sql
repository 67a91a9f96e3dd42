-- The stored users after merging the export.
WITH incoming AS (
    SELECT * FROM users_export
    WHERE user_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY user_name DESC, phone DESC NULLS LAST, ssid DESC NULLS LAST, real_name DESC NULLS LAST,
            email DESC NULLS LAST, register_time DESC NULLS LAST
    ) = 1
),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM stored_users)
SELECT *, if(user_id IN (SELECT user_id FROM stored_users), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored_users ANTI JOIN changed USING (user_id)
