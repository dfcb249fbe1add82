SELECT * EXCEPT (prescription_id, doctor_name, prescription_date, missing_prescription)
FROM {db}.controlled_substance_register WHERE missing_prescription
ORDER BY sale_timestamp DESC NULLS LAST, sale_id, line_no
