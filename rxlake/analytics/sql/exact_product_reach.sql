SELECT product_id, period, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, unnest([strftime(sale_timestamp, '%Y-%m'), 'all']) AS period FROM invoice_lines)
WHERE invoice_status = 'completed' AND product_id NOTNULL AND customer_id NOTNULL AND sale_timestamp NOTNULL GROUP BY ALL
