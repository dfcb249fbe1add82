SELECT product_id, warehouse_id, supplier_id, batch_number, expiry_date,
    sum(quantity_delta) AS current_quantity, max(event_time) AS last_event_time
FROM {db}.facts_inventory GROUP BY ALL
