WITH events AS (
    SELECT product_id, warehouse_id, batch_number, quantity_delta,
        row_number() OVER (PARTITION BY event_id ORDER BY request_id DESC) = 1 AS passed
    FROM stock_request_events
    UNION ALL
    SELECT product_id, warehouse_id, batch_number, quantity_delta, false FROM order_receipt_events
), lots AS (
    SELECT product_id, warehouse_id, batch_number, count(*) AS event_count, sum(quantity_delta)::BIGINT AS emitted,
        sum(if(passed, quantity_delta, 0))::BIGINT AS valid
    FROM events GROUP BY ALL
), placed AS (
    SELECT *, if(product_id IN (SELECT product_id FROM current_products)
        AND warehouse_id IN (SELECT warehouse_id FROM current_warehouses), valid, 0) AS loaded
    FROM lots
)
SELECT product_id, warehouse_id, batch_number, event_count, emitted AS emitted_quantity, loaded AS warehouse_quantity,
    valid - loaded AS unloaded_quantity, emitted - valid AS quarantined_quantity,
    coalesce(l.quantity_on_hand, 0) AS quantity_on_hand, coalesce(l.quantity_on_hand, 0) - loaded AS difference
FROM placed LEFT JOIN lot_ledger l USING (product_id, warehouse_id, batch_number)
