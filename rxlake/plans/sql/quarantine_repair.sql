WITH records AS (
    SELECT source_topic, source_partition, source_offset, any_value(raw_event) AS old_text,
        any_value(event_id) AS old_id, bool_or(dedupe_rank = 1 AND is_valid) AS is_silver
    FROM parsed_records WHERE domain IN ('inventory', 'procurement', 'sales') GROUP BY ALL
), screened AS (
    SELECT *, CASE WHEN is_silver ISNULL THEN 'unknown_record' WHEN is_silver THEN 'not_quarantined'
        WHEN row_number() OVER (
            PARTITION BY source_topic, source_partition, source_offset ORDER BY submitted_at DESC, repair_id DESC) > 1
        THEN 'superseded' WHEN NOT is_valid THEN 'still_invalid' WHEN old_id <> event_id THEN 'id_changed' END AS refusal
    FROM parsed_texts LEFT JOIN records USING (source_topic, source_partition, source_offset) WHERE repair_id NOTNULL
), judged AS (
    SELECT *, CASE WHEN refusal NOTNULL THEN refusal
        WHEN row_number() OVER (PARTITION BY domain, event_id, refusal ORDER BY submitted_at DESC, repair_id DESC) > 1
            OR domain || event_id IN (SELECT domain || event_id FROM silver_events) THEN 'duplicate'
        WHEN domain <> 'inventory' OR (product_id IN (SELECT product_id FROM current_products)
            AND warehouse_id IN (SELECT warehouse_id FROM current_warehouses)) THEN 'loaded'
        ELSE 'silver_only' END AS outcome
    FROM screened
)
SELECT repair_id, event_id, outcome,
    CASE WHEN outcome IN ('loaded', 'silver_only') THEN
        coalesce(array_to_string(
            list_filter(map_keys(a.fields), lambda name: a.fields[name] IS DISTINCT FROM b.fields[name]), ','), '')
    END AS changed_fields,
    if(outcome = 'loaded' AND domain = 'inventory', quantity_delta, NULL) AS stock_change,
    CASE WHEN outcome = 'loaded' AND domain = 'sales'
         THEN (if(event_type = 'SALE_CANCELLED', -quantity, quantity) * unit_price)::DECIMAL(20, 2) END AS revenue_change
FROM judged
LEFT JOIN event_fields a ON a.text_key = concat(domain, ':' || old_text)
LEFT JOIN event_fields b ON b.text_key = domain || ':' || raw_event
