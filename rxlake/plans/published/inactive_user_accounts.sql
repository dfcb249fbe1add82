SELECT user_id, username, full_name, user_role, last_login,
    datediff({today}, date_from_unix_date(int(floor(unix_seconds(last_login) / 86400)))) AS days_since_login
FROM {db}.staff_users
WHERE status = 'active' AND (last_login IS NULL OR unix_micros({now}) - unix_micros(last_login) > 90 * 86400000000)
ORDER BY days_since_login DESC NULLS FIRST
