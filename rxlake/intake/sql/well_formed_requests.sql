SELECT *, nullif(trim(idempotency_key, ' '), '') AS retry_key,
    if(route IN ('stock_sold', 'stock_expired'), -abs(quantity::BIGINT), quantity) AS delta
FROM operator_requests
WHERE product_id <> '' AND warehouse_id <> '' AND batch_number <> '' AND quantity <> 0 AND (
    (route = 'stock_received' AND expiry_date NOTNULL AND quantity > 0)
    OR (route = 'stock_sold' AND expiry_date NOTNULL AND sale_id <> '')
    OR (route = 'stock_expired' AND expiry_date NOTNULL)
    OR (route = 'stock_adjusted' AND reason <> ''))
