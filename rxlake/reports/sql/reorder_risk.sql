SELECT product_id, warehouse_id, batch_number, expiry_date, current_quantity, reorder_point, reorder_quantity,
    lead_time_days, preferred_supplier_id, current_quantity - reorder_point AS quantity_gap,
    ['OUT_OF_STOCK', 'BELOW_THRESHOLD', 'APPROACHING_THRESHOLD', 'HEALTHY'][risk_rank] AS risk_status, risk_rank,
    brand_name, generic_name, warehouse_name
FROM (
    SELECT *, CASE WHEN current_quantity <= 0 THEN 1 WHEN current_quantity < reorder_point THEN 2
                   WHEN 4 * current_quantity < 5 * reorder_point::BIGINT THEN 3 ELSE 4 END AS risk_rank
    FROM lot_balances JOIN governing_policies USING (product_id, warehouse_id))
JOIN current_products USING (product_id)
JOIN current_warehouses USING (warehouse_id)
