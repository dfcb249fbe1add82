WITH tested AS (
    SELECT domain, event_id, event_type, concat_ws(',',
        CASE WHEN product_id NOTNULL AND product_id NOT IN (SELECT product_id FROM current_products)
             THEN 'unknown_product' END,
        CASE WHEN warehouse_id NOTNULL AND warehouse_id NOT IN (SELECT warehouse_id FROM current_warehouses)
             THEN 'unknown_warehouse' END,
        CASE WHEN domain <> 'sales' AND supplier_id NOTNULL
             AND supplier_id NOT IN (SELECT supplier_id FROM current_suppliers) THEN 'unknown_supplier' END,
        CASE WHEN domain <> 'procurement' AND sale_id NOTNULL AND sale_id NOT IN (SELECT sale_id FROM invoices)
             THEN 'unknown_sale' END,
        CASE WHEN domain = 'procurement'
             AND po_id NOT IN (SELECT po_id FROM silver_events WHERE event_type = 'PO_CREATED') THEN 'unknown_order' END,
        CASE WHEN event_type = 'SALE_CANCELLED'
             AND original_event_id NOT IN (SELECT event_id FROM silver_events WHERE event_type = 'SALE_CREATED')
             THEN 'unknown_original' END) AS quarantine_reasons,
        source_partition, source_offset, raw_event
    FROM silver_events
)
SELECT * FROM tested WHERE quarantine_reasons <> ''
