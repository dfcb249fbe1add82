-- The rows of each layer as each midnight check sees them.
WITH seen AS (
    SELECT check_time, domain, source_kafka_timestamp, event_time, product_id, warehouse_id,
        is_valid AND dedupe_rank = min(dedupe_rank) OVER (PARTITION BY check_time, domain, event_id) AS is_silver
    FROM midnight_checks JOIN parsed_records ON source_kafka_timestamp < check_time
)
SELECT check_time, domain, unnest(['bronze', if(is_silver, 'silver', 'quarantine')]) AS layer,
    source_kafka_timestamp AS stamp
FROM seen
UNION ALL
SELECT s.check_time, domain, 'warehouse', event_time
FROM seen s
JOIN checked_extracts p ON p.check_time = s.check_time AND p.entity = 'product' AND p.entity_id = product_id
JOIN checked_extracts w ON w.check_time = s.check_time AND w.entity = 'warehouse' AND w.entity_id = warehouse_id
WHERE is_silver AND domain = 'inventory' AND event_time <= s.check_time
