-- Every row of every layer, with the time that counts as its update.
SELECT domain, 'bronze' AS layer, source_kafka_timestamp AS stamp FROM parsed_records
UNION ALL SELECT domain, 'silver', source_kafka_timestamp FROM silver_events
UNION ALL SELECT domain, 'quarantine', source_kafka_timestamp FROM quarantined_records
UNION ALL SELECT domain, 'staging', event_time FROM silver_events
UNION ALL SELECT domain, 'fact', event_time FROM loaded_events
UNION ALL SELECT 'inventory', 'snapshot', last_event_time FROM inventory_snapshot
