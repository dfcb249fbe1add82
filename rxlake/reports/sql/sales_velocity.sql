SELECT *,
    round(avg(daily_units_sold) OVER (pair ROWS 6 PRECEDING)::DECIMAL(30, 6), 2)::DECIMAL(20, 2) AS rolling_7d_avg,
    round(avg(daily_units_sold) OVER (pair ROWS 29 PRECEDING)::DECIMAL(30, 6), 2)::DECIMAL(20, 2) AS rolling_30d_avg
FROM (
    SELECT event_date, product_id, brand_name, generic_name, warehouse_id, warehouse_name,
        (sum(quantity) FILTER (sold))::BIGINT AS daily_units_sold
    FROM named_sales GROUP BY ALL)
WINDOW pair AS (PARTITION BY product_id, warehouse_id ORDER BY event_date)
