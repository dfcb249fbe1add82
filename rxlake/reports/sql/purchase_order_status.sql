SELECT pending_orders.*, brand_name, generic_name, warehouse_name, supplier_name
FROM pending_orders
LEFT JOIN current_suppliers USING (supplier_id)
LEFT JOIN current_products USING (product_id)
LEFT JOIN current_warehouses USING (warehouse_id)
