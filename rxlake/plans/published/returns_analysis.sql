WITH totals AS (
    SELECT product_id, warehouse_id, sum(quantity) FILTER (WHERE event_type = 'SALE_CREATED') AS total_units_sold,
        sum(quantity) FILTER (WHERE event_type = 'SALE_CANCELLED') AS total_units_returned
    FROM {db}.facts_sales GROUP BY ALL
)
SELECT product_id, brand_name, generic_name, warehouse_id, warehouse_name, total_units_sold, total_units_returned,
    CAST(100BD * total_units_returned / total_units_sold AS decimal(20,2)) AS return_rate_pct
FROM totals LEFT JOIN {db}.products USING (product_id) LEFT JOIN {db}.warehouses USING (warehouse_id)
ORDER BY return_rate_pct DESC NULLS LAST
