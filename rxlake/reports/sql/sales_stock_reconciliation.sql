SELECT sale_id, product_id, warehouse_id, coalesce(sold, 0)::BIGINT AS units_sold,
    coalesce(issued, 0)::BIGINT AS units_issued, units_sold - units_issued AS difference,
    CASE WHEN issued ISNULL THEN 'no_stock_movement' WHEN sold ISNULL THEN 'no_sale' ELSE 'quantity_mismatch' END AS finding
FROM (SELECT sale_id, product_id, warehouse_id, sum(quantity) AS sold FROM created_sales GROUP BY ALL)
FULL JOIN (SELECT sale_id, product_id, warehouse_id, -sum(quantity_delta) AS issued
           FROM inventory_silver WHERE event_type = 'STOCK_SOLD' GROUP BY ALL)
    USING (sale_id, product_id, warehouse_id)
WHERE sold IS DISTINCT FROM issued
