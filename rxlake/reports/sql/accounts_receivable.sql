SELECT sale_id, invoice_number, customer_id, full_name AS customer_name, sale_timestamp::DATE AS sale_date,
    total_amount_payable, coalesce(paid, 0)::DECIMAL(22, 2) AS amount_paid,
    (total_amount_payable - amount_paid)::DECIMAL(22, 2) AS outstanding_amount,
    (DATE '2026-04-01' - sale_date)::INT AS age_days
FROM invoices
LEFT JOIN (SELECT related_sale_id AS sale_id, sum(amount) AS paid FROM payments WHERE status = 'completed' GROUP BY ALL)
    USING (sale_id)
LEFT JOIN customers USING (customer_id)
WHERE status = 'completed' AND outstanding_amount > 0
