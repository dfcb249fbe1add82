WITH accepted AS (
    SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS turn FROM operator_requests
    WHERE route = 'policy_deactivate' OR (
        (reorder_point < 0 OR reorder_quantity < 1 OR lead_time_days < 1) IS NOT TRUE AND CASE route
            WHEN 'policy_create' THEN product_id || warehouse_id || reorder_point || reorder_quantity NOTNULL
            WHEN 'policy_update' THEN coalesce(reorder_point, reorder_quantity, lead_time_days) NOTNULL OR supplier_id NOTNULL
        END)
), policies AS (
    SELECT 'stored' AS origin, policy_id AS source_id, 0 AS since, * EXCLUDE (policy_id, created_at) FROM reorder_policies
    UNION ALL
    SELECT 'created', request_id, turn, product_id, warehouse_id, reorder_point, reorder_quantity, supplier_id,
        coalesce(lead_time_days, 7), true, received_at
    FROM accepted WHERE route = 'policy_create'
), addressed AS (
    SELECT origin, source_id, active, r.* FROM policies
    JOIN accepted r ON origin = 'stored' AND source_id = r.policy_id AND route <> 'policy_create'
    UNION ALL
    SELECT origin, source_id, active, r.* FROM policies p
    JOIN accepted r ON p.product_id = r.product_id AND p.warehouse_id = r.warehouse_id
    WHERE route = 'policy_create' AND turn > since
), effective AS (
    SELECT * FROM addressed QUALIFY route <> 'policy_create'
        OR (active AND turn = min(turn) FILTER (route <> 'policy_update') OVER (PARTITION BY origin, source_id))
), changes AS (
    SELECT origin, source_id, bool_or(route <> 'policy_update') AS stopped, max(received_at) AS changed_at,
        arg_max(reorder_point, turn) FILTER (route = 'policy_update') AS new_point,
        arg_max(reorder_quantity, turn) FILTER (route = 'policy_update') AS new_quantity,
        arg_max(supplier_id, turn) FILTER (route = 'policy_update') AS new_supplier,
        arg_max(lead_time_days, turn) FILTER (route = 'policy_update') AS new_lead_time
    FROM effective GROUP BY ALL
)
SELECT origin, source_id, product_id, warehouse_id, coalesce(new_point, reorder_point) AS reorder_point,
    coalesce(new_quantity, reorder_quantity) AS reorder_quantity,
    coalesce(new_supplier, preferred_supplier_id) AS preferred_supplier_id,
    coalesce(new_lead_time, lead_time_days) AS lead_time_days, active AND stopped IS NOT TRUE AS active,
    coalesce(changed_at, updated_at) AS updated_at
FROM policies LEFT JOIN changes USING (origin, source_id)
