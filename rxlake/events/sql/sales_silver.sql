SELECT event_id, event_type, event_time, event_date, producer, schema_version,
    sale_id, product_id, warehouse_id, quantity, unit_price, currency, customer_type, original_event_id,
    kafka_key, raw_event, source_topic, source_partition, source_offset, source_kafka_timestamp
FROM silver_events WHERE domain = 'sales'
