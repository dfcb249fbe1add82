SELECT * FROM bronze_records WHERE source_topic = 'sales_events'
