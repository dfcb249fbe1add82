WITH days AS (
    SELECT event_date, product_id, warehouse_id, sum(quantity) FILTER (WHERE event_type = 'SALE_CREATED') AS units
    FROM {db}.facts_sales GROUP BY ALL
)
SELECT event_date, product_id, brand_name, generic_name, warehouse_id, warehouse_name, units AS daily_units_sold,
    CAST(try_divide(1BD * sum(units) OVER short, count(units) OVER short) AS decimal(20,2)) AS rolling_7d_avg,
    CAST(try_divide(1BD * sum(units) OVER long, count(units) OVER long) AS decimal(20,2)) AS rolling_30d_avg
FROM days LEFT JOIN {db}.products USING (product_id) LEFT JOIN {db}.warehouses USING (warehouse_id)
WINDOW short AS (PARTITION BY product_id, warehouse_id ORDER BY event_date ROWS 6 PRECEDING),
    long AS (PARTITION BY product_id, warehouse_id ORDER BY event_date ROWS 29 PRECEDING)
