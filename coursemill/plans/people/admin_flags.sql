-- Whether each stored user has the administrator role.
SELECT
    user_id, user_name,
    EXISTS (FROM user_roles r WHERE r.user_id = u.user_id AND role_name = 'Admin') AS is_admin
FROM stored_users u
