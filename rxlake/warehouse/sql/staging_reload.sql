SELECT domain, event_id, event_type, event_time, event_date, producer, schema_version, source_partition, source_offset
FROM silver_events
