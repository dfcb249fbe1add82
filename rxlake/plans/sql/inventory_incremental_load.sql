WITH loaded AS (
    SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS inserted_at FROM mid_period_movements
    UNION ALL
    SELECT *, TIMESTAMPTZ '2026-04-01 00:00:00+00' FROM loaded_events ANTI JOIN mid_period_movements USING (event_id)
    WHERE domain = 'inventory'
)
SELECT event_id, event_type, event_time, producer, loaded.product_id, warehouse_id, batch_number, quantity_delta,
    inserted_at, valid_from AS product_valid_from
FROM loaded ASOF JOIN product_versions v ON v.product_id = loaded.product_id AND valid_from <= inserted_at
