WITH patterns AS (
    SELECT doctor_name, product_id, count(*) AS total_prescriptions, max(prescription_date) AS last_prescription_date
    FROM {db}.prescriptions LATERAL VIEW explode(array_distinct(line_items.product_id)) AS product_id GROUP BY ALL
)
SELECT doctor_name, product_id, brand_name, generic_name, drug_schedule, therapeutic_class, total_prescriptions,
    last_prescription_date
FROM patterns JOIN {db}.products USING (product_id)
ORDER BY total_prescriptions DESC
