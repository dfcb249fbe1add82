SELECT supplier_id, supplier_name, drug_license_no, license_expiry_date, gstin, supplier_type, {today} AS checked_date,
    days_until_expiry, license_status, contact_name AS primary_contact, phone AS primary_phone, email AS primary_email
FROM {db}.licensed_suppliers LATERAL VIEW OUTER inline(filter(contacts, contact -> contact.is_primary)) contact
ORDER BY days_until_expiry NULLS LAST
