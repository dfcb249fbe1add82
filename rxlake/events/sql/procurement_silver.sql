SELECT event_id, event_type, event_time, event_date, producer, schema_version,
    po_id, product_id, ordered_quantity, supplier_id, trigger_reason, approved_by, received_quantity, warehouse_id, reason,
    kafka_key, raw_event, source_topic, source_partition, source_offset, source_kafka_timestamp
FROM silver_events WHERE domain = 'procurement'
