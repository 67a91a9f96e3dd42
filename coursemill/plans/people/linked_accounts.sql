-- The lowest account that each account can reach through shared contacts.
WITH RECURSIVE contacts AS (
    SELECT user_id, 'phone' AS kind, trim(phone, ' ') AS contact FROM users_export
    UNION SELECT user_id, 'ssid', trim(ssid, ' ') FROM users_export
    UNION SELECT user_id, 'email', lower(trim(email, ' ')) FROM users_export
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE contact <> ''
),
reach (user_id, reached) AS (
    SELECT user_id, user_id FROM users_export
    UNION
    SELECT user_id, other FROM reach JOIN links ON one = reached
)
SELECT user_id, min(reached) AS person_id, count(*) AS accounts FROM reach GROUP BY user_id
