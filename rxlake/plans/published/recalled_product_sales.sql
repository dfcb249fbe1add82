SELECT sale_id, line_no, sale_item_id, invoice_number, sale_timestamp, product_id, brand_name, generic_name,
    p.status AS product_status, quantity_sold, line_total, c.full_name AS customer_name, username AS dispensed_by
FROM {db}.invoice_lines
JOIN {db}.products p USING (product_id)
LEFT JOIN {db}.customers c USING (customer_id)
LEFT JOIN {db}.staff_users USING (user_id)
WHERE p.status IN ('recalled', 'banned')
ORDER BY sale_timestamp DESC NULLS LAST
