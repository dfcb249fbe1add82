SELECT product_id, warehouse_id, supplier_id, batch_number, expiry_date,
    sum(quantity_delta)::BIGINT AS current_quantity, max(event_time) AS last_event_time
FROM loaded_events WHERE domain = 'inventory' GROUP BY ALL
