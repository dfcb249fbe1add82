SELECT *, CAST(CAST(100 * gross_revenue AS decimal(24,0)) / sum(gross_revenue) OVER (PARTITION BY currency)
    AS decimal(5,2)) AS revenue_share_pct
FROM (
    SELECT customer_type, currency, count(*) AS transactions, sum(quantity) AS units_sold,
        sum(line_revenue) AS gross_revenue
    FROM {db}.facts_sales WHERE event_type = 'SALE_CREATED' GROUP BY ALL)
