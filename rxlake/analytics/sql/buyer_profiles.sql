-- What the customer segments are learned from.
SELECT customer_id, (DATE '2026-04-01' - max(sale_timestamp)::DATE)::INT AS recency_days, count(*) AS purchases,
    coalesce(sum(total_amount_payable), 0)::DECIMAL(22, 2) AS spend
FROM invoices WHERE status = 'completed' AND customer_id NOTNULL AND sale_timestamp NOTNULL GROUP BY customer_id
