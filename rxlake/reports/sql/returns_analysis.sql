SELECT *, round((100 * total_units_returned / total_units_sold)::DECIMAL(30, 9), 2)::DECIMAL(20, 2) AS return_rate_pct
FROM (
    SELECT product_id, brand_name, generic_name, warehouse_id, warehouse_name,
        (sum(quantity) FILTER (sold))::BIGINT AS total_units_sold,
        (sum(quantity) FILTER (NOT sold))::BIGINT AS total_units_returned
    FROM named_sales GROUP BY ALL)
