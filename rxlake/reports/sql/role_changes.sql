SELECT log_id, logged_at, action_name, audit_activity.username AS changed_by, target.username AS target_username,
    CASE WHEN json_type(TRY_CAST(old_values AS JSON), '$.role') = 'VARCHAR' THEN old_values ->> '$.role' END AS old_role,
    CASE WHEN json_type(TRY_CAST(new_values AS JSON), '$.role') = 'VARCHAR' THEN new_values ->> '$.role' END AS new_role,
    new_role NOTNULL AND (old_role ISNULL OR old_role <> new_role) AS role_changed
FROM audit_activity LEFT JOIN staff_users target ON target.user_id = entity_id
WHERE action_name = 'role_change' OR (action_name = 'UPDATE' AND entity = 'users')
