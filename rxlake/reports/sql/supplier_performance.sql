SELECT supplier_id, supplier_name, count(*) AS total_pos, count(*) FILTER (po_status = 'RECEIVED') AS fulfilled_pos,
    count(*) FILTER (po_status = 'CANCELLED') AS cancelled_pos, count(*) FILTER (po_status = 'PENDING') AS open_pos,
    round((100 * fulfilled_pos / total_pos)::DECIMAL(30, 9), 1)::DECIMAL(4, 1) AS fulfillment_rate_pct,
    round((avg(actual_lead_time_days) FILTER (po_status = 'RECEIVED'))::DECIMAL(30, 9), 1)::DECIMAL(12, 1)
        AS avg_lead_time_days,
    sum(ordered_quantity)::BIGINT AS total_units_ordered, sum(received_quantity)::BIGINT AS total_units_received,
    round((100 * total_units_received / total_units_ordered)::DECIMAL(30, 9), 1)::DECIMAL(20, 1) AS fill_rate_pct
FROM po_lifecycle GROUP BY supplier_id, supplier_name
