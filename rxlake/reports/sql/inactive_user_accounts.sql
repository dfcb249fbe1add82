SELECT user_id, username, full_name, user_role, last_login, (DATE '2026-04-01' - last_login::DATE)::INT AS days_since_login
FROM staff_users WHERE status = 'active' AND (last_login >= '2026-01-01') IS NOT TRUE
