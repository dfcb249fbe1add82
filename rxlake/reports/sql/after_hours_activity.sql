SELECT log_id, logged_at, hour(logged_at)::INT AS hour_of_day, user_id, username, user_role, action_name, entity,
    entity_id, ip_address
FROM audit_activity WHERE hour_of_day NOT BETWEEN 8 AND 19
