SELECT supplier_id, s.supplier_name, supplier_type, license_status, coalesce(total_pos, 0) AS total_pos,
    fulfillment_rate_pct, fill_rate_pct, avg_lead_time_days, typical_lead_time_days,
    avg_lead_time_days - typical_lead_time_days AS lead_time_gap_days
FROM {db}.licensed_suppliers s LEFT JOIN {db}.supplier_performance USING (supplier_id)
