-- The inventory fact table without its surrogate keys.
SELECT event_id, event_type, event_time, event_date, date_trunc('month', event_date)::DATE AS event_month, producer,
    product_id, warehouse_id, batch_number, expiry_date, quantity_delta, supplier_id, sale_id, reason AS adjustment_reason,
    (supplier_id IN (SELECT supplier_id FROM current_suppliers)) IS TRUE AS supplier_known
FROM loaded_events WHERE domain = 'inventory'
