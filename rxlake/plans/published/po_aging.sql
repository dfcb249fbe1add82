SELECT po_id, product_id, brand_name, supplier_id, supplier_name, ordered_quantity, created_at, approved_at,
    CAST(CAST(unix_micros({now}) - unix_micros(created_at) AS decimal(19,0)) / 86400000000 AS decimal(12,1)) AS age_days,
    po_status
FROM {db}.po_lifecycle WHERE po_status IN ('PENDING', 'APPROVED')
ORDER BY created_at
