WITH addresses AS (SELECT supplier_id, unnest(addresses, recursive := true) FROM current_suppliers)
SELECT supplier_id, supplier_name, gstin, drug_license_no, license_expiry_date, supplier_type, payment_terms,
    typical_lead_time_days, contact_name, contact_role, phone, email, address_line_1, city, state_name, pincode
FROM current_suppliers
LEFT JOIN primary_contacts USING (supplier_id)
LEFT JOIN (SELECT * FROM addresses WHERE address_type = 'shipping') USING (supplier_id)
WHERE status = 'active'
