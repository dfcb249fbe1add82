-- Every invoice line with its invoice, its buyer and its seller.
SELECT sale_id, line_no, invoice_number, sale_timestamp, lines.status AS invoice_status, customer_id, prescription_id,
    line.*, customers.full_name AS customer_name, government_id, username AS dispensed_by
FROM (SELECT *, unnest(line_items) AS line, generate_subscripts(line_items, 1)::INT AS line_no FROM invoices) lines
LEFT JOIN customers USING (customer_id)
LEFT JOIN staff_users USING (user_id)
WHERE line NOTNULL
