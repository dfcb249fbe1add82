SELECT sale_id, line_no, invoice_number, sale_timestamp, product_id, brand_name, generic_name, drug_schedule,
    quantity_sold, mrp_at_sale, price_per_unit_at_sale, invoice_lines.customer_id, customer_name, government_id,
    prescription_id, doctor_name, prescription_date, prescription_id ISNULL AS missing_prescription, dispensed_by
FROM invoice_lines JOIN current_products USING (product_id) LEFT JOIN prescriptions USING (prescription_id)
WHERE invoice_status = 'completed' AND drug_schedule IN ('Schedule H1', 'Schedule X', 'NDPS')
