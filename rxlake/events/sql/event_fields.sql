-- The scalar fields of each distinct event text of a topic, as a map in the order of their names.
SELECT concat(domain, ':' || raw_event) AS text_key, map_from_entries(list((field, value) ORDER BY field)) AS fields
FROM (SELECT DISTINCT domain, raw_event, COLUMNS([
    'event_id', 'event_type', 'event_time', 'producer', 'schema_version', 'product_id', 'warehouse_id', 'batch_number',
    'expiry_date', 'quantity_delta', 'supplier_id', 'sale_id', 'reason', 'po_id', 'ordered_quantity', 'trigger_reason',
    'approved_by', 'received_quantity', 'quantity', 'unit_price', 'currency', 'customer_type', 'original_event_id'
])::VARCHAR FROM parsed_texts)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (domain, raw_event))))
WHERE list_contains(['event_id', 'event_type', 'event_time', 'producer', 'schema_version', 'product_id', 'warehouse_id']
    || CASE domain
        WHEN 'inventory' THEN ['batch_number', 'expiry_date', 'quantity_delta', 'supplier_id', 'sale_id', 'reason']
        WHEN 'sales' THEN ['sale_id', 'quantity', 'unit_price', 'currency', 'customer_type', 'original_event_id']
        ELSE ['po_id', 'ordered_quantity', 'supplier_id', 'trigger_reason', 'approved_by', 'received_quantity', 'reason']
    END, field)
GROUP BY domain, raw_event
