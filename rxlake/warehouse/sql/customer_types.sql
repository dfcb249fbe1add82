-- The customer type dimension after monthly runs, without its surrogate key.
SELECT customer_type AS customer_id, customer_type AS full_name, customer_type,
    date_trunc('month', min(event_time)) + INTERVAL 1 MONTH AS created_at,
    date_trunc('month', max(event_time)) + INTERVAL 1 MONTH AS updated_at
FROM sales_silver WHERE customer_type NOTNULL GROUP BY customer_type
