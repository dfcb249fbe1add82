SELECT supplier_id, supplier_name, drug_license_no, license_expiry_date, gstin, supplier_type, checked_date,
    days_until_expiry, license_status, contact_name AS primary_contact, phone AS primary_phone, email AS primary_email
FROM licensed_suppliers LEFT JOIN primary_contacts USING (supplier_id)
