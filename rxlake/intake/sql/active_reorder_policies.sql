SELECT * EXCLUDE (active) FROM policy_changes_apply WHERE active
QUALIFY source_id = max(source_id) OVER (PARTITION BY product_id, warehouse_id)
