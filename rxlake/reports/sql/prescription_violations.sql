SELECT * EXCLUDE (prescription_id, doctor_name, prescription_date, missing_prescription)
FROM controlled_substance_register WHERE missing_prescription
