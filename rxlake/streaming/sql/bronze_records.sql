SELECT record_key AS kafka_key, record_value AS raw_event, topic AS source_topic, partition_no AS source_partition,
    record_offset AS source_offset, broker_time AS source_kafka_timestamp
FROM topic_records
