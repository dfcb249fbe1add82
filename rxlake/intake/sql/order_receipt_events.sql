WITH receipts AS (
    SELECT *, sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode('local:po_received:' || po_id)) AS digest
    FROM operator_requests WHERE request_id IN (SELECT request_id FROM order_request_outcomes WHERE result = 'received')
)
SELECT po_id,
    (digest[:12] || '5' || digest[14:16] || hex(('0x' || digest[17])::INT % 4 + 8) || digest[18:32])::UUID::VARCHAR
        AS event_id,
    'STOCK_RECEIVED' AS event_type, receipts.received_at AS event_time, coalesce(operator_name, 'webapp') AS producer,
    o.product_id, o.warehouse_id, 'PO-' || upper(po_id[:8]) AS batch_number, NULL::DATE AS expiry_date,
    ordered_quantity AS quantity_delta, o.supplier_id
FROM receipts JOIN pending_orders o USING (po_id)
