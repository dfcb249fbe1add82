SELECT po_id, po_number, supplier_id, supplier_name, order_date, purchase_orders.status AS po_status,
    list_sum(list_transform(line_items, lambda line: line.line_total))::DECIMAL(22, 2) AS po_total_amount,
    coalesce(paid, 0)::DECIMAL(22, 2) AS amount_paid, (po_total_amount - amount_paid)::DECIMAL(22, 2) AS outstanding_amount,
    (DATE '2026-04-01' - order_date)::INT AS age_days
FROM purchase_orders
LEFT JOIN (SELECT related_po_id AS po_id, sum(amount) AS paid FROM payments WHERE status = 'completed' GROUP BY ALL)
    USING (po_id)
LEFT JOIN current_suppliers USING (supplier_id)
WHERE po_status <> 'cancelled' AND outstanding_amount > 0
