SELECT * FROM bronze_records WHERE source_topic = 'inventory_events'
