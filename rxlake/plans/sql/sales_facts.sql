-- The sales fact table without its surrogate keys.
SELECT event_id, event_type, event_time, event_date, date_trunc('month', event_date)::DATE AS event_month, producer,
    sale_id, product_id, warehouse_id, quantity, unit_price,
    (if(event_type = 'SALE_CANCELLED', -1, 1) * quantity::BIGINT * unit_price)::DECIMAL(20, 2) AS line_revenue,
    currency, customer_type, original_event_id,
    product_id IN (SELECT product_id FROM current_products) AS product_known,
    warehouse_id IN (SELECT warehouse_id FROM current_warehouses) AS warehouse_known
FROM sales_silver
