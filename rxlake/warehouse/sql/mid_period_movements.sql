-- The inventory facts that follow from only the records and extracts known on 2026-01-01.
WITH known AS (
    SELECT entity, entity_id FROM master_extracts WHERE extract_date <= '2026-01-01'
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY entity)
), newest AS (
    SELECT * FROM parsed_records WHERE domain = 'inventory' AND source_kafka_timestamp < '2026-01-01'
    QUALIFY dedupe_rank = min(dedupe_rank) OVER (PARTITION BY event_id)
)
SELECT * FROM newest
ANTI JOIN (SELECT * FROM inventory_quarantine WHERE quarantine_reasons <> 'duplicate_event_id')
    USING (source_partition, source_offset)
WHERE product_id IN (SELECT entity_id FROM known WHERE entity = 'product')
    AND warehouse_id IN (SELECT entity_id FROM known WHERE entity = 'warehouse')
