SELECT product_id, warehouse_id, batch_number, sum(quantity_delta)::BIGINT AS current_quantity, count(*) AS movements,
    max(event_time) AS last_event_time
FROM loaded_events WHERE domain = 'inventory' GROUP BY ALL
