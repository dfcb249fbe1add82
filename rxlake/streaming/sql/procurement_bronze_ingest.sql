SELECT * FROM bronze_records WHERE source_topic = 'procurement_events'
