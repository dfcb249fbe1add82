SELECT source_partition, source_offset, event_id, event_type, CASE event_type
    WHEN 'PO_CREATED' THEN concat_ws(',', envelope,
        if(po_id <> '', NULL, 'missing_payload_po_id'),
        if(product_id <> '', NULL, 'missing_payload_product_id'),
        if(ordered_quantity <> 0, NULL, 'missing_payload_ordered_quantity'),
        if(supplier_id <> '', NULL, 'missing_payload_supplier_id'),
        if(trigger_reason <> '', NULL, 'missing_payload_trigger_reason'),
        if(ordered_quantity <= 0, 'ordered_quantity_must_be_positive', NULL),
        if(trigger_reason NOT IN ('', 'AUTO_REORDER', 'MANUAL'), 'invalid_trigger_reason', NULL))
    WHEN 'PO_APPROVED' THEN concat_ws(',', envelope,
        if(po_id <> '', NULL, 'missing_payload_po_id'),
        if(approved_by <> '', NULL, 'missing_payload_approved_by'))
    WHEN 'PO_RECEIVED' THEN concat_ws(',', envelope,
        if(po_id <> '', NULL, 'missing_payload_po_id'),
        if(product_id <> '', NULL, 'missing_payload_product_id'),
        if(received_quantity <> 0, NULL, 'missing_payload_received_quantity'),
        if(warehouse_id <> '', NULL, 'missing_payload_warehouse_id'),
        if(received_quantity <= 0, 'received_quantity_must_be_positive', NULL))
    WHEN 'PO_CANCELLED' THEN concat_ws(',', envelope,
        if(po_id <> '', NULL, 'missing_payload_po_id'),
        if(reason <> '', NULL, 'missing_payload_reason'))
    ELSE concat_ws(',', envelope, 'unsupported_event_type') END AS violations
FROM envelope_violations WHERE domain = 'procurement' AND violations <> ''
