WITH days AS (
    SELECT event_date, product_id, warehouse_id, currency, customer_type,
        count_if(event_type = 'SALE_CREATED') AS transactions,
        sum(quantity) FILTER (WHERE event_type = 'SALE_CREATED') AS units_sold,
        sum(line_revenue) FILTER (WHERE event_type = 'SALE_CREATED') AS gross_revenue,
        count_if(event_type = 'SALE_CANCELLED') AS cancellations,
        sum(quantity) FILTER (WHERE event_type = 'SALE_CANCELLED') AS units_returned,
        sum(line_revenue) AS net_revenue
    FROM {db}.facts_sales GROUP BY ALL
)
SELECT event_date, product_id, brand_name, generic_name, form_factor, hsn_code, warehouse_id, warehouse_name,
    currency, customer_type, transactions, units_sold, gross_revenue, cancellations, units_returned, net_revenue
FROM days LEFT JOIN {db}.products USING (product_id) LEFT JOIN {db}.warehouses USING (warehouse_id)
