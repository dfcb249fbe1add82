SELECT trunc(date_from_unix_date(int(floor(unix_seconds(payment_date) / 86400))), 'month') AS payment_month,
    payer_type, payment_method, status, count(*) AS transaction_count, sum(amount) AS total_amount
FROM {db}.payments GROUP BY ALL
ORDER BY payment_month DESC, total_amount DESC
