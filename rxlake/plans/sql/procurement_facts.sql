-- The procurement fact table without its surrogate keys.
SELECT event_id, event_type, event_time, event_date, date_trunc('month', event_date)::DATE AS event_month, producer,
    po_id, product_id, ordered_quantity, supplier_id, trigger_reason, approved_by, received_quantity, warehouse_id, reason,
    (product_id IN (SELECT product_id FROM current_products)) IS TRUE AS product_known,
    (supplier_id IN (SELECT supplier_id FROM current_suppliers)) IS TRUE AS supplier_known,
    (warehouse_id IN (SELECT warehouse_id FROM current_warehouses)) IS TRUE AS warehouse_known
FROM procurement_silver
