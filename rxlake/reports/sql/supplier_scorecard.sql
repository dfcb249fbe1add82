SELECT supplier_id, licensed_suppliers.supplier_name, supplier_type, license_status, coalesce(total_pos, 0) AS total_pos,
    fulfillment_rate_pct, fill_rate_pct, avg_lead_time_days, typical_lead_time_days,
    (avg_lead_time_days - typical_lead_time_days)::DECIMAL(13, 1) AS lead_time_gap_days
FROM licensed_suppliers LEFT JOIN supplier_performance USING (supplier_id)
