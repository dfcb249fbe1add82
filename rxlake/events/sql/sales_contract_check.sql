SELECT source_partition, source_offset, event_id, event_type, CASE
    WHEN event_type IN ('SALE_CREATED', 'SALE_CANCELLED') THEN concat_ws(',', envelope,
        if(sale_id <> '', NULL, 'missing_payload_sale_id'),
        if(product_id <> '', NULL, 'missing_payload_product_id'),
        if(warehouse_id <> '', NULL, 'missing_payload_warehouse_id'),
        if(quantity <> 0, NULL, 'missing_payload_quantity'),
        if(NOT created OR unit_price <> 0, NULL, 'missing_payload_unit_price'),
        if(NOT created OR currency <> '', NULL, 'missing_payload_currency'),
        if(NOT created OR customer_type <> '', NULL, 'missing_payload_customer_type'),
        if(created OR original_event_id <> '', NULL, 'missing_payload_original_event_id'),
        if(quantity <= 0, 'quantity_must_be_positive', NULL),
        if(created AND unit_price <= 0, 'unit_price_must_be_positive', NULL),
        if(created AND customer_type NOT IN ('', 'RETAIL', 'HOSPITAL', 'DISTRIBUTOR'), 'invalid_customer_type', NULL),
        if(created AND currency NOT IN ('', 'INR', 'USD', 'EUR', 'GBP'), 'invalid_currency', NULL))
    ELSE concat_ws(',', envelope, 'unsupported_event_type') END AS violations
FROM (SELECT *, event_type = 'SALE_CREATED' AS created FROM envelope_violations)
WHERE domain = 'sales' AND violations <> ''
