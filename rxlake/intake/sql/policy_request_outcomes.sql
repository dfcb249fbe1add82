SELECT request_id, received_at, route, policy_id, CASE route
    WHEN 'policy_create' THEN CASE
        WHEN product_id || warehouse_id || reorder_point || reorder_quantity ISNULL THEN 'missing_field'
        WHEN illegal THEN 'out_of_range' ELSE 'created' END
    WHEN 'policy_update' THEN CASE
        WHEN illegal THEN 'out_of_range'
        WHEN coalesce(reorder_point, reorder_quantity, lead_time_days) ISNULL AND supplier_id ISNULL THEN 'no_changes'
        WHEN known THEN 'updated' ELSE 'not_found' END
    WHEN 'policy_deactivate' THEN if(known, 'deactivated', 'not_found')
END AS result
FROM (
    SELECT *, reorder_point < 0 OR reorder_quantity < 1 OR lead_time_days < 1 AS illegal,
        policy_id IN (SELECT policy_id FROM reorder_policies) AS known
    FROM operator_requests)
WHERE result NOTNULL
