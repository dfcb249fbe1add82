SELECT log_id, logged_at, user_id, username, user_role, action_name, entity, entity_id, old_values, new_values,
    ip_address
FROM {db}.audit_logs LEFT JOIN {db}.staff_users USING (user_id)
ORDER BY logged_at DESC NULLS LAST, log_id DESC
