WITH orders AS (
    SELECT *, aggregate(line_items.line_total, CAST(NULL AS decimal(22,2)),
        (total, line) -> CAST(coalesce(total + line, total, line) AS decimal(22,2))) AS po_total_amount
    FROM {db}.purchase_orders WHERE status <> 'cancelled'
), settled AS (
    SELECT related_po_id AS po_id, sum(amount) AS paid FROM {db}.payments WHERE status = 'completed' GROUP BY ALL
)
SELECT po_id, po_number, supplier_id, supplier_name, order_date, orders.status AS po_status, po_total_amount,
    coalesce(paid, 0) AS amount_paid, CAST(po_total_amount - amount_paid AS decimal(22,2)) AS outstanding_amount,
    datediff({today}, order_date) AS age_days
FROM orders LEFT JOIN settled USING (po_id) LEFT JOIN {db}.suppliers USING (supplier_id)
WHERE po_total_amount > coalesce(paid, 0)
ORDER BY outstanding_amount DESC
