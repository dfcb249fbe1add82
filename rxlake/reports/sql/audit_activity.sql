SELECT log_id, logged_at, user_id, username, user_role, action_name, entity, entity_id, old_values, new_values, ip_address
FROM audit_logs LEFT JOIN staff_users USING (user_id)
