SELECT po_id, po_number, order_date, purchase_orders.status AS po_status, supplier_id, supplier_name, drug_license_no,
    license_expiry_date, (order_date - license_expiry_date)::INT AS days_unlicensed
FROM purchase_orders JOIN current_suppliers USING (supplier_id)
WHERE coalesce(po_status, '') <> 'cancelled' AND days_unlicensed > 0
