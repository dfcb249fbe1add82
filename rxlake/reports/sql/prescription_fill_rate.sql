SELECT prescription_id, customer_id, full_name AS customer_name, doctor_name, prescription_date,
    coalesce(len(list_filter(line_items, lambda item: item.prescription_item_id NOTNULL)), 0) AS prescribed_products,
    coalesce(sales, 0) AS linked_sales, linked_sales > 0 AS fulfilled
FROM prescriptions
LEFT JOIN customers USING (customer_id)
LEFT JOIN (SELECT prescription_id, count(*) AS sales FROM invoices WHERE status = 'completed' GROUP BY ALL)
    USING (prescription_id)
