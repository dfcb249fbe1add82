SELECT * FROM (
    SELECT sha256(product_id || '|' || warehouse_id || '|2026-03-31') AS po_id, product_id, warehouse_id,
        coalesce(preferred_supplier_id, supplier_id, 'UNKNOWN') AS supplier_id, reorder_quantity AS ordered_quantity,
        'AUTO_REORDER' AS trigger_reason, 'DRAFT' AS status, TIMESTAMPTZ '2026-03-31 23:00:00+00' AS created_at
    FROM governing_policies
    JOIN (SELECT product_id, warehouse_id, min(current_quantity) AS lowest FROM lot_balances GROUP BY ALL)
        USING (product_id, warehouse_id)
    LEFT JOIN current_products USING (product_id)
    ANTI JOIN (SELECT * FROM pending_orders WHERE status NOT IN ('CANCELLED', 'RECEIVED')) USING (product_id, warehouse_id)
    WHERE lowest < reorder_point
) ANTI JOIN pending_orders USING (po_id)
