WITH orders AS (
    SELECT po_id,
        max(struct(event_time, event_id, product_id, supplier_id, ordered_quantity, trigger_reason))
            FILTER (WHERE event_type = 'PO_CREATED') AS created,
        max(struct(event_time, event_id, approved_by)) FILTER (WHERE event_type = 'PO_APPROVED') AS approved,
        max(struct(event_time, event_id, warehouse_id)) FILTER (WHERE event_type = 'PO_RECEIVED') AS received,
        max(struct(event_time, event_id, reason)) FILTER (WHERE event_type = 'PO_CANCELLED') AS cancelled,
        sum(received_quantity) FILTER (WHERE event_type = 'PO_RECEIVED') AS received_quantity
    FROM {db}.facts_procurement GROUP BY po_id
)
SELECT po_id, created.product_id, brand_name, generic_name, created.supplier_id, supplier_name,
    created.ordered_quantity, received_quantity, received.warehouse_id, warehouse_name, created.trigger_reason,
    approved.approved_by, created.event_time AS created_at, approved.event_time AS approved_at,
    received.event_time AS received_at, cancelled.event_time AS cancelled_at, cancelled.reason AS cancellation_reason,
    CASE WHEN cancelled IS NOT NULL THEN 'CANCELLED' WHEN received IS NOT NULL THEN 'RECEIVED'
         WHEN approved IS NOT NULL THEN 'APPROVED' ELSE 'PENDING' END AS po_status,
    CAST(CAST(unix_micros(received_at) - unix_micros(created_at) AS decimal(19,0)) / 86400000000 AS decimal(12,1))
        AS actual_lead_time_days
FROM orders
LEFT JOIN {db}.products p ON p.product_id = created.product_id
LEFT JOIN {db}.suppliers s ON s.supplier_id = created.supplier_id
LEFT JOIN {db}.warehouses w ON w.warehouse_id = received.warehouse_id
WHERE created IS NOT NULL
