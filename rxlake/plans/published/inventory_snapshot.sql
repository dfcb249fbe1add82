SELECT product_id, brand_name, generic_name, form_factor, hsn_code, b.supplier_id AS event_supplier_id,
    coalesce(b.supplier_id, p.supplier_id) AS supplier_id, supplier_name, gstin,
    warehouse_id, warehouse_name, temperature_range, batch_number, expiry_date, current_quantity, last_event_time
FROM {db}.inventory_balance b
JOIN {db}.products p USING (product_id)
JOIN {db}.warehouses USING (warehouse_id)
LEFT JOIN {db}.suppliers s ON s.supplier_id = b.supplier_id
WHERE current_quantity <> 0
ORDER BY brand_name NULLS LAST, warehouse_name NULLS LAST, batch_number
