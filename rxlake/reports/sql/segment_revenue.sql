SELECT *,
    round((100 * gross_revenue / sum(gross_revenue) OVER (PARTITION BY currency))::DECIMAL(30, 9), 2)::DECIMAL(5, 2)
        AS revenue_share_pct
FROM (
    SELECT customer_type, currency, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
        sum(revenue)::DECIMAL(30, 2) AS gross_revenue
    FROM created_sales GROUP BY ALL)
