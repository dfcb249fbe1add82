SELECT product_id, warehouse_id, coalesce(held, 0)::BIGINT AS on_hand, coalesce(sold, 0)::BIGINT AS units_30d,
    round((30 * on_hand / sold)::DECIMAL(30, 9), 1)::DECIMAL(20, 1) AS days_of_cover, lead_time_days,
    (30 * on_hand / sold < lead_time_days) IS TRUE AS runs_out_first
FROM governing_policies
LEFT JOIN (SELECT product_id, warehouse_id, sum(greatest(current_quantity, 0)) AS held FROM lot_balances GROUP BY ALL)
    USING (product_id, warehouse_id)
LEFT JOIN (SELECT product_id, warehouse_id, sum(quantity) AS sold FROM created_sales
           WHERE event_date BETWEEN '2026-03-02' AND '2026-03-31' GROUP BY ALL)
    USING (product_id, warehouse_id)
