SELECT product_id, brand_name, status AS product_status, sold.*, held.*, ordered.*
FROM current_products p,
    (SELECT coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold, count(DISTINCT sale_id) AS invoice_count,
         count(DISTINCT customer_id) AS customer_count,
         count(DISTINCT sale_id) FILTER (customer_id ISNULL) AS anonymous_invoices
     FROM invoice_lines WHERE product_id = p.product_id AND invoice_status = 'completed') sold,
    (SELECT count(*) AS lots_in_stock, coalesce(sum(current_quantity), 0)::BIGINT AS units_in_stock
     FROM lot_balances WHERE product_id = p.product_id AND current_quantity > 0) held,
    (SELECT count(*) AS open_orders
     FROM pending_orders WHERE product_id = p.product_id AND status NOT IN ('CANCELLED', 'RECEIVED')) ordered
WHERE status IN ('recalled', 'banned')
