SELECT domain, event_id, event_type, event_time, producer, source_partition, source_offset FROM silver_events
