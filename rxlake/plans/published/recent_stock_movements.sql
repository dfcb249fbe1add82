SELECT row_number() OVER (ORDER BY event_time DESC, event_id) AS position, event_id, event_type, event_time,
    product_id, warehouse_id, batch_number, quantity_delta, supplier_id, sale_id, adjustment_reason
FROM (SELECT * FROM {db}.staging_inventory ORDER BY event_time DESC, event_id LIMIT 50)
