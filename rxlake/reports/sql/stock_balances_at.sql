SELECT product_id, warehouse_id, batch_number,
    last(expiry_date ORDER BY event_time, expiry_date) FILTER (expiry_date NOTNULL) AS expiry_date,
    sum(quantity_delta)::BIGINT AS current_quantity, max(event_time) AS last_event_time
FROM loaded_events WHERE domain = 'inventory' AND event_time <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY product_id, warehouse_id, batch_number
