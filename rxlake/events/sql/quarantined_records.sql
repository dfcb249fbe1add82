-- The records of all domains that have at least one reason against them.
SELECT *, concat_ws(',',
    if(event_id ISNULL, 'missing_event_id', NULL),
    if(event_type ISNULL, 'missing_event_type', NULL),
    if(event_time ISNULL, 'invalid_event_time', NULL),
    if(producer ISNULL, 'missing_producer', NULL),
    nullif(CASE domain
        WHEN 'inventory' THEN concat_ws(',',
            if(event_type NOT SIMILAR TO 'STOCK_(RECEIVED|SOLD|ADJUSTED|EXPIRED)', 'unsupported_event_type', NULL),
            if(product_id ISNULL, 'missing_product_id', NULL),
            if(warehouse_id ISNULL, 'missing_warehouse_id', NULL),
            if(batch_number ISNULL, 'missing_batch_number', NULL),
            if(quantity_delta ISNULL, 'missing_quantity_delta', NULL),
            if(event_type SIMILAR TO 'STOCK_(RECEIVED|SOLD|EXPIRED)' AND expiry_date ISNULL, 'missing_expiry_date', NULL),
            if(event_type = 'STOCK_RECEIVED' AND quantity_delta <= 0, 'received_quantity_must_be_positive', NULL),
            if(event_type SIMILAR TO 'STOCK_(SOLD|EXPIRED)' AND quantity_delta >= 0,
                'decrement_event_must_be_negative', NULL),
            if(event_type = 'STOCK_ADJUSTED' AND quantity_delta = 0, 'adjustment_quantity_must_be_non_zero', NULL),
            if(event_type = 'STOCK_ADJUSTED' AND reason ISNULL, 'missing_adjustment_reason', NULL),
            if(event_type = 'STOCK_SOLD' AND sale_id ISNULL, 'missing_sale_id', NULL))
        WHEN 'procurement' THEN CASE
            WHEN event_type = 'PO_CREATED' THEN concat_ws(',',
                if(po_id ISNULL, 'po_created_missing_po_id', NULL),
                if(product_id ISNULL, 'po_created_missing_product_id', NULL),
                if(ordered_quantity > 0, NULL, 'po_created_invalid_ordered_quantity'),
                if(supplier_id ISNULL, 'po_created_missing_supplier_id', NULL),
                if(trigger_reason NOT IN ('AUTO_REORDER', 'MANUAL'), 'po_created_invalid_trigger_reason', NULL))
            WHEN event_type = 'PO_APPROVED' THEN concat_ws(',',
                if(po_id ISNULL, 'po_approved_missing_po_id', NULL),
                if(approved_by ISNULL, 'po_approved_missing_approved_by', NULL))
            WHEN event_type = 'PO_RECEIVED' THEN concat_ws(',',
                if(po_id ISNULL, 'po_received_missing_po_id', NULL),
                if(product_id ISNULL, 'po_received_missing_product_id', NULL),
                if(received_quantity > 0, NULL, 'po_received_invalid_received_quantity'),
                if(warehouse_id ISNULL, 'po_received_missing_warehouse_id', NULL))
            WHEN event_type = 'PO_CANCELLED' THEN concat_ws(',',
                if(po_id ISNULL, 'po_cancelled_missing_po_id', NULL),
                if(reason ISNULL, 'po_cancelled_missing_reason', NULL))
            WHEN event_type NOTNULL THEN 'unsupported_event_type' END
        WHEN 'sales' THEN concat_ws(',',
            if(event_type NOT IN ('SALE_CREATED', 'SALE_CANCELLED'), 'unsupported_event_type', NULL),
            if(sale_id ISNULL, 'missing_sale_id', NULL),
            if(product_id ISNULL, 'missing_product_id', NULL),
            if(warehouse_id ISNULL, 'missing_warehouse_id', NULL),
            if(quantity > 0, NULL, 'quantity_must_be_positive'),
            if(event_type = 'SALE_CREATED' AND unit_price ISNULL, 'sale_created_missing_unit_price', NULL),
            if(event_type = 'SALE_CREATED' AND unit_price <= 0, 'sale_created_unit_price_must_be_positive', NULL),
            if(event_type = 'SALE_CREATED' AND currency ISNULL, 'sale_created_missing_currency', NULL),
            if(event_type = 'SALE_CREATED' AND customer_type NOT IN ('RETAIL', 'HOSPITAL', 'DISTRIBUTOR'),
                'sale_created_invalid_customer_type', NULL),
            if(event_type = 'SALE_CANCELLED' AND original_event_id ISNULL,
                'sale_cancelled_missing_original_event_id', NULL))
    END, ''),
    if(dedupe_rank > 1, 'duplicate_event_id', NULL)
) AS quarantine_reasons
FROM parsed_records WHERE quarantine_reasons <> ''
