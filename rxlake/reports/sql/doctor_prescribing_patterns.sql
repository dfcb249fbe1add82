SELECT doctor_name, product_id, brand_name, generic_name, drug_schedule, therapeutic_class,
    count(DISTINCT prescription_id) AS total_prescriptions, max(prescription_date) AS last_prescription_date
FROM (SELECT *, unnest(line_items).product_id AS product_id FROM prescriptions) JOIN current_products USING (product_id)
GROUP BY ALL
