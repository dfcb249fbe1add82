SELECT date_trunc('month', payment_date)::DATE AS payment_month, payer_type, payment_method, status,
    count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM payments GROUP BY ALL
