SELECT row_number() OVER (ORDER BY event_time DESC, event_id)::INT AS position, event_id, event_type, event_time,
    product_id, warehouse_id, batch_number, quantity_delta, supplier_id, sale_id, adjustment_reason
FROM inventory_silver QUALIFY position <= 50
