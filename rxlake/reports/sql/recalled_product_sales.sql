SELECT sale_id, line_no, sale_item_id, invoice_number, sale_timestamp, product_id, brand_name, generic_name,
    status AS product_status, quantity_sold, line_total, customer_name, dispensed_by
FROM invoice_lines JOIN current_products USING (product_id) WHERE status IN ('recalled', 'banned')
