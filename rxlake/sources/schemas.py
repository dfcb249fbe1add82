"""Input table schemas. The first column of each operational table is its ID."""

SCHEMAS = {
    "topic_records": """
        record_offset bigint, topic string, partition_no int, broker_time timestamp,
        record_key string, record_value string""",
    "record_repairs": """
        repair_id bigint, submitted_at timestamp, topic string, partition_no int, record_offset bigint,
        repaired_by string, repaired_value string""",
    "operator_requests": """
        request_id bigint, received_at timestamp, route string, operator_name string, idempotency_key string,
        product_id string, warehouse_id string, batch_number string, expiry_date date, quantity int,
        supplier_id string, sale_id string, reason string, po_id string, policy_id bigint,
        reorder_point int, reorder_quantity int, lead_time_days int""",
    "reorder_policies": """
        policy_id bigint, product_id string, warehouse_id string, reorder_point int, reorder_quantity int,
        preferred_supplier_id string, lead_time_days int, active boolean,
        created_at timestamp, updated_at timestamp""",
    "pending_orders": """
        po_id string, product_id string, warehouse_id string, supplier_id string, ordered_quantity int,
        trigger_reason string, status string, created_at timestamp, approved_at timestamp, sent_at timestamp,
        received_at timestamp, approved_by string, notes string""",
    "master_extracts": """
        entity_id string, entity string, extract_date date,
        product struct<
            supplier_id: string, brand_name: string, generic_name: string, form_factor: string, hsn_code: string,
            drug_schedule: string, therapeutic_class: string, status: string, mrp_per_unit: decimal(10,2)>,
        supplier struct<
            supplier_name: string, gstin: string, drug_license_no: string, license_expiry_date: date,
            supplier_type: string, payment_terms: string, typical_lead_time_days: int, status: string,
            contacts: array<struct<
                contact_name: string, contact_role: string, phone: string, email: string, is_primary: boolean>>,
            addresses: array<struct<
                address_type: string, address_line_1: string, city: string, state_name: string, pincode: string>>>,
        warehouse struct<warehouse_name: string, temperature_range: string, is_active: boolean>""",
    "staff_users": """
        user_id string, username string, full_name string, email string, user_role string, status string,
        created_at timestamp, last_login timestamp""",
    "customers": """
        customer_id string, full_name string, phone string, email string, address string, date_of_birth date,
        government_id string, created_at timestamp""",
    "invoices": """
        sale_id string, user_id string, customer_id string, prescription_id string, invoice_number string,
        total_tax_amount decimal(12,2), total_amount_payable decimal(12,2), payment_method string, status string,
        sale_timestamp timestamp, notes string,
        line_items array<struct<
            sale_item_id: string, product_id: string, quantity_sold: int, mrp_at_sale: decimal(10,2),
            price_per_unit_at_sale: decimal(10,2), discount_amount: decimal(10,2),
            tax_percentage_at_sale: decimal(4,2), line_total: decimal(12,2)>>""",
    "prescriptions": """
        prescription_id string, customer_id string, doctor_name string, prescription_date date, notes string,
        line_items array<struct<prescription_item_id: string, product_id: string, dosage_instructions: string>>""",
    "purchase_orders": """
        po_id string, supplier_id string, created_by string, po_number string, order_date date,
        expected_delivery_date date, status string, notes string,
        line_items array<struct<
            po_item_id: string, product_id: string, quantity_ordered: int, unit_price: decimal(10,2),
            line_total: decimal(12,2)>>,
        receipts array<struct<grn_id: string, received_by: string, receipt_date: timestamp, status: string>>""",
    "payments": """
        payment_id string, related_sale_id string, related_po_id string, payer_type string, payment_method string,
        amount decimal(12,2), payment_date timestamp, transaction_ref string, status string""",
    "audit_logs": """
        log_id bigint, user_id string, entity_id string, action_name string, entity string,
        old_values string, new_values string, logged_at timestamp, ip_address string""",
}
"""staff_users intentionally omits password_hash so that it is never read or exposed."""

OPERATIONAL_TABLES = (
    "master_extracts",
    "staff_users",
    "customers",
    "invoices",
    "prescriptions",
    "purchase_orders",
    "payments",
    "audit_logs",
)
