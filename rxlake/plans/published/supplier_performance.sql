SELECT supplier_id, supplier_name, count(*) AS total_pos, count_if(po_status = 'RECEIVED') AS fulfilled_pos,
    count_if(po_status = 'CANCELLED') AS cancelled_pos, count_if(po_status = 'PENDING') AS open_pos,
    CAST(100BD * fulfilled_pos / total_pos AS decimal(4,1)) AS fulfillment_rate_pct,
    CAST(try_divide(sum(actual_lead_time_days) FILTER (WHERE po_status = 'RECEIVED'), fulfilled_pos) AS decimal(12,1))
        AS avg_lead_time_days,
    sum(ordered_quantity) AS total_units_ordered, sum(received_quantity) AS total_units_received,
    CAST(100BD * total_units_received / total_units_ordered AS decimal(20,1)) AS fill_rate_pct
FROM {db}.po_lifecycle GROUP BY supplier_id, supplier_name
