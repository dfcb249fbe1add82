SELECT sale.product_id, valid_from, currency, brand_name, supplier_id, count(*) AS transactions,
    sum(quantity)::BIGINT AS units_sold, sum(revenue)::DECIMAL(30, 2) AS gross_revenue
FROM created_sales sale LEFT JOIN product_versions v
    ON v.product_id = sale.product_id AND valid_from <= event_time AND event_time < coalesce(valid_to, 'infinity')
GROUP BY ALL
