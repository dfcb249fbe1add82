-- The master rows that are current at each midnight check.
SELECT check_time, entity, entity_id, product.drug_schedule, supplier.status, supplier.license_expiry_date
FROM midnight_checks JOIN master_extracts ON extract_date <= check_time::DATE
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY check_time, entity)
