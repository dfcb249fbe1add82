SELECT source_partition, source_offset, event_id, event_type, CASE
    WHEN event_type SIMILAR TO 'STOCK_(RECEIVED|SOLD|ADJUSTED|EXPIRED)' THEN concat_ws(',', envelope,
        if(product_id <> '', NULL, 'missing_payload_product_id'),
        if(warehouse_id <> '', NULL, 'missing_payload_warehouse_id'),
        if(batch_number <> '', NULL, 'missing_payload_batch_number'),
        if(event_type = 'STOCK_ADJUSTED' OR expiry_date_text <> '', NULL, 'missing_payload_expiry_date'),
        if(event_type <> 'STOCK_SOLD' OR sale_id <> '', NULL, 'missing_payload_sale_id'),
        if(event_type <> 'STOCK_ADJUSTED' OR reason <> '', NULL, 'missing_payload_reason'),
        CASE WHEN quantity_delta ISNULL THEN 'missing_payload_quantity_delta'
             WHEN event_type = 'STOCK_ADJUSTED' THEN if(quantity_delta = 0, 'invalid_quantity_zero', NULL)
             WHEN sign(quantity_delta) <> if(event_type = 'STOCK_RECEIVED', 1, -1) THEN 'invalid_quantity_sign' END)
    ELSE concat_ws(',', envelope, 'unsupported_event_type') END AS violations
FROM envelope_violations WHERE domain = 'inventory' AND violations <> ''
