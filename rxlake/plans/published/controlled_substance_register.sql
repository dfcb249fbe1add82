SELECT sale_id, line_no, invoice_number, sale_timestamp, product_id, brand_name, generic_name, drug_schedule,
    quantity_sold, mrp_at_sale, price_per_unit_at_sale, l.customer_id, c.full_name AS customer_name, government_id,
    prescription_id, doctor_name, prescription_date, prescription_id IS NULL AS missing_prescription,
    username AS dispensed_by
FROM {db}.invoice_lines l
JOIN {db}.products USING (product_id)
LEFT JOIN {db}.customers c ON c.customer_id = l.customer_id
LEFT JOIN {db}.prescriptions USING (prescription_id)
LEFT JOIN {db}.staff_users USING (user_id)
WHERE l.status = 'completed' AND drug_schedule IN ('Schedule H1', 'Schedule X', 'NDPS')
ORDER BY sale_timestamp DESC NULLS LAST, sale_id, line_no
