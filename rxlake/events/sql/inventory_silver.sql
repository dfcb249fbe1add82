SELECT event_id, event_type, event_time, event_date, producer, schema_version,
    product_id, warehouse_id, batch_number, expiry_date, quantity_delta, supplier_id, sale_id, reason AS adjustment_reason,
    kafka_key, raw_event, source_topic, source_partition, source_offset, source_kafka_timestamp
FROM silver_events WHERE domain = 'inventory'
