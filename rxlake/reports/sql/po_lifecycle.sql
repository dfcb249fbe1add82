WITH latest AS (
    SELECT *, sum(received_quantity) OVER (PARTITION BY po_id, event_type)::BIGINT AS all_received
    FROM procurement_silver
    QUALIFY row_number() OVER (PARTITION BY po_id, event_type ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT po_id, product_id, brand_name, generic_name, supplier_id, supplier_name, ordered_quantity,
    all_received AS received_quantity, warehouse_id, warehouse_name, trigger_reason, approved_by,
    created_at, approved_at, received_at, cancelled_at, reason AS cancellation_reason,
    CASE WHEN cancelled_at NOTNULL THEN 'CANCELLED' WHEN received_at NOTNULL THEN 'RECEIVED'
         WHEN approved_at NOTNULL THEN 'APPROVED' ELSE 'PENDING' END AS po_status,
    round(((epoch_us(received_at) - epoch_us(created_at)) / 86400e6)::DECIMAL(30, 12), 1)::DECIMAL(12, 1)
        AS actual_lead_time_days
FROM (SELECT po_id, product_id, supplier_id, ordered_quantity, trigger_reason, event_time AS created_at
      FROM latest WHERE event_type = 'PO_CREATED')
LEFT JOIN (SELECT po_id, approved_by, event_time AS approved_at FROM latest WHERE event_type = 'PO_APPROVED') USING (po_id)
LEFT JOIN (SELECT po_id, warehouse_id, all_received, event_time AS received_at FROM latest WHERE event_type = 'PO_RECEIVED')
    USING (po_id)
LEFT JOIN (SELECT po_id, reason, event_time AS cancelled_at FROM latest WHERE event_type = 'PO_CANCELLED') USING (po_id)
LEFT JOIN (SELECT product_id, brand_name, generic_name FROM current_products) USING (product_id)
LEFT JOIN current_suppliers USING (supplier_id)
LEFT JOIN current_warehouses USING (warehouse_id)
