SELECT payment_date::DATE AS collection_date, payment_method, count(*) AS payment_count,
    sum(amount)::DECIMAL(22, 2) AS total_collected
FROM payments WHERE payer_type = 'customer' AND status = 'completed' GROUP BY ALL
