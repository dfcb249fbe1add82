-- Every broker record with its event fields and its rank among its copies.
SELECT *,
    row_number() OVER (
        PARTITION BY source_topic, event_id, CASE WHEN event_id IS NULL THEN raw_event END
        ORDER BY source_kafka_timestamp DESC NULLS LAST, source_offset DESC, source_partition DESC
    )::INT AS dedupe_rank
FROM parsed_texts WHERE repair_id ISNULL
