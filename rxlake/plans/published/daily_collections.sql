SELECT date_from_unix_date(int(floor(unix_seconds(payment_date) / 86400))) AS collection_date, payment_method,
    count(*) AS payment_count, sum(amount) AS total_collected
FROM {db}.payments WHERE status = 'completed' AND payer_type = 'customer' GROUP BY ALL
ORDER BY collection_date DESC
