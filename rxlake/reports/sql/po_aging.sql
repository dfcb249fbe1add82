SELECT po_id, product_id, brand_name, supplier_id, supplier_name, ordered_quantity, created_at, approved_at,
    round(((epoch_us(DATE '2026-04-01') - epoch_us(created_at)) / 86400e6)::DECIMAL(30, 12), 1)::DECIMAL(12, 1) AS age_days,
    po_status
FROM po_lifecycle WHERE received_at ISNULL AND cancelled_at ISNULL
