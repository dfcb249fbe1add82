-- The demand forecast without the forecast.
SELECT product_id, warehouse_id,
    sum(if(event_date BETWEEN '2026-02-04' AND '2026-03-03', quantity, 0))::BIGINT AS naive_units,
    sum(if(event_date BETWEEN '2026-03-04' AND '2026-03-31', quantity, 0))::BIGINT AS actual_units
FROM created_sales GROUP BY product_id, warehouse_id HAVING min(event_date) < '2026-03-04'
