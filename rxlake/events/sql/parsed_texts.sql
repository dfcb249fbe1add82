-- The event fields of all domains in every broker record and every repair, and whether they are valid.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(record_value) THEN record_value::JSON END AS doc
    FROM (
        SELECT * FROM topic_records
        UNION ALL BY NAME
        SELECT * EXCLUDE (repaired_value), repaired_value AS record_value FROM record_repairs)
), fields AS (
    SELECT
        replace(topic, '_events', '') AS domain, repair_id, submitted_at,
        record_key AS kafka_key, record_value AS raw_event, topic AS source_topic, partition_no AS source_partition,
        record_offset AS source_offset, broker_time AS source_kafka_timestamp,
        doc ->> '$.event_id' AS event_id,
        doc ->> '$.event_type' AS event_type,
        doc ->> '$.event_time' AS event_time_text,
        doc ->> '$.producer' AS producer,
        doc ->> '$.payload.product_id' AS product_id,
        doc ->> '$.payload.warehouse_id' AS warehouse_id,
        doc ->> '$.payload.batch_number' AS batch_number,
        doc ->> '$.payload.expiry_date' AS expiry_date_text,
        doc ->> '$.payload.supplier_id' AS supplier_id,
        doc ->> '$.payload.sale_id' AS sale_id,
        doc ->> '$.payload.reason' AS reason,
        doc ->> '$.payload.po_id' AS po_id,
        doc ->> '$.payload.trigger_reason' AS trigger_reason,
        doc ->> '$.payload.approved_by' AS approved_by,
        doc ->> '$.payload.currency' AS currency,
        doc ->> '$.payload.customer_type' AS customer_type,
        doc ->> '$.payload.original_event_id' AS original_event_id,
        TRY_CAST(doc ->> '$.payload.unit_price' AS DECIMAL(10, 2)) AS unit_price,
        TRY_CAST(regexp_extract(json_extract(doc, '$.schema_version'), '^-?\d+$') AS INT) AS schema_version,
        TRY_CAST(regexp_extract(json_extract(doc, '$.payload.quantity'), '^-?\d+$') AS INT) AS quantity,
        TRY_CAST(regexp_extract(json_extract(doc, '$.payload.quantity_delta'), '^-?\d+$') AS INT) AS quantity_delta,
        TRY_CAST(regexp_extract(json_extract(doc, '$.payload.ordered_quantity'), '^-?\d+$') AS INT) AS ordered_quantity,
        TRY_CAST(regexp_extract(json_extract(doc, '$.payload.received_quantity'), '^-?\d+$') AS INT) AS received_quantity
    FROM documents
)
SELECT *,
    CASE WHEN event_time_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
         THEN TRY_CAST(event_time_text AS TIMESTAMPTZ) END AS event_time,
    event_time::DATE AS event_date,
    CASE WHEN expiry_date_text SIMILAR TO '\d{4}-\d\d-\d\d' THEN TRY_CAST(expiry_date_text AS DATE) END AS expiry_date,
    (event_id NOTNULL AND event_time NOTNULL AND producer NOTNULL AND CASE domain
        WHEN 'inventory' THEN product_id NOTNULL AND warehouse_id NOTNULL AND batch_number NOTNULL AND CASE event_type
            WHEN 'STOCK_RECEIVED' THEN quantity_delta > 0 AND expiry_date NOTNULL
            WHEN 'STOCK_SOLD' THEN quantity_delta < 0 AND expiry_date NOTNULL AND sale_id NOTNULL
            WHEN 'STOCK_EXPIRED' THEN quantity_delta < 0 AND expiry_date NOTNULL
            WHEN 'STOCK_ADJUSTED' THEN quantity_delta <> 0 AND reason NOTNULL END
        WHEN 'procurement' THEN po_id NOTNULL AND CASE event_type
            WHEN 'PO_CREATED' THEN product_id NOTNULL AND supplier_id NOTNULL AND ordered_quantity > 0
                AND (trigger_reason ISNULL OR trigger_reason IN ('AUTO_REORDER', 'MANUAL'))
            WHEN 'PO_APPROVED' THEN approved_by NOTNULL
            WHEN 'PO_RECEIVED' THEN product_id NOTNULL AND warehouse_id NOTNULL AND received_quantity > 0
            WHEN 'PO_CANCELLED' THEN reason NOTNULL END
        WHEN 'sales' THEN sale_id NOTNULL AND product_id NOTNULL AND warehouse_id NOTNULL AND quantity > 0 AND CASE event_type
            WHEN 'SALE_CREATED' THEN unit_price > 0 AND currency NOTNULL
                AND (customer_type ISNULL OR customer_type IN ('RETAIL', 'HOSPITAL', 'DISTRIBUTOR'))
            WHEN 'SALE_CANCELLED' THEN original_event_id NOTNULL END
    END) IS TRUE AS is_valid
FROM fields
