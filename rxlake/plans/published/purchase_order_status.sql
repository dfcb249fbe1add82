SELECT o.*, brand_name, generic_name, warehouse_name, supplier_name
FROM {db}.orders_drafted o
LEFT JOIN {db}.products p ON p.product_id = o.product_id
LEFT JOIN {db}.warehouses w ON w.warehouse_id = o.warehouse_id
LEFT JOIN {db}.suppliers s ON s.supplier_id = o.supplier_id
ORDER BY created_at DESC
