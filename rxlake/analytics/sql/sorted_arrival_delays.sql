SELECT domain, date_trunc('month', source_kafka_timestamp)::DATE AS arrival_month,
    list_sort(list((epoch_us(source_kafka_timestamp) - epoch_us(event_time)) / 1e6)) AS delays
FROM silver_events WHERE source_kafka_timestamp NOTNULL GROUP BY ALL
