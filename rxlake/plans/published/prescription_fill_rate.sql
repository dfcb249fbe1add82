WITH sold AS (SELECT prescription_id, count(*) AS sales FROM {db}.invoices WHERE status = 'completed' GROUP BY ALL)
SELECT prescription_id, customer_id, full_name AS customer_name, doctor_name, prescription_date,
    coalesce(array_size(array_compact(line_items.prescription_item_id)), 0L) AS prescribed_products,
    coalesce(sales, 0) AS linked_sales, sales IS NOT NULL AS fulfilled
FROM {db}.prescriptions LEFT JOIN sold USING (prescription_id) LEFT JOIN {db}.customers USING (customer_id)
