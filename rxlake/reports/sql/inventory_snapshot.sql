SELECT product_id, brand_name, generic_name, form_factor, hsn_code, stock.supplier_id AS event_supplier_id,
    coalesce(stock.supplier_id, product.supplier_id) AS supplier_id, supplier_name, gstin,
    warehouse_id, warehouse_name, temperature_range, batch_number, expiry_date, current_quantity, last_event_time
FROM inventory_balance stock
LEFT JOIN current_suppliers USING (supplier_id)
JOIN current_products product USING (product_id)
JOIN current_warehouses USING (warehouse_id)
WHERE current_quantity <> 0
