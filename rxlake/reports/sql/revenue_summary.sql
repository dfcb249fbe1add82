SELECT event_date, product_id, brand_name, generic_name, form_factor, hsn_code, warehouse_id, warehouse_name,
    currency, customer_type, count(*) FILTER (sold) AS transactions, (sum(quantity) FILTER (sold))::BIGINT AS units_sold,
    (sum(line_revenue) FILTER (sold))::DECIMAL(30, 2) AS gross_revenue, count(*) FILTER (NOT sold) AS cancellations,
    (sum(quantity) FILTER (NOT sold))::BIGINT AS units_returned, sum(line_revenue)::DECIMAL(30, 2) AS net_revenue
FROM named_sales GROUP BY ALL
