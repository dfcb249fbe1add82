WITH movements AS (
    SELECT *, date_trunc('month', event_date)::DATE AS month FROM loaded_events WHERE domain = 'inventory'
), months AS (
    SELECT product_id, warehouse_id, batch_number,
        unnest(generate_series(min(month), greatest(max(month), '2026-03-01'), INTERVAL 1 MONTH))::DATE AS stock_month
    FROM movements GROUP BY product_id, warehouse_id, batch_number
)
SELECT product_id, warehouse_id, batch_number, stock_month,
    sum(if(month < stock_month, quantity_delta, 0))::BIGINT AS opening_quantity,
    sum(if(month = stock_month AND event_type = 'STOCK_RECEIVED', quantity_delta, 0))::BIGINT AS received,
    sum(if(month = stock_month AND event_type = 'STOCK_SOLD', quantity_delta, 0))::BIGINT AS sold,
    sum(if(month = stock_month AND event_type = 'STOCK_ADJUSTED', quantity_delta, 0))::BIGINT AS adjusted,
    sum(if(month = stock_month AND event_type = 'STOCK_EXPIRED', quantity_delta, 0))::BIGINT AS expired,
    sum(if(month <= stock_month, quantity_delta, 0))::BIGINT AS closing_quantity
FROM months JOIN movements USING (product_id, warehouse_id, batch_number)
GROUP BY product_id, warehouse_id, batch_number, stock_month
HAVING bool_or(month = stock_month) OR (opening_quantity <> 0 AND stock_month <= '2026-03-01')
