SELECT date_trunc('hour', event_time) AS hour_start, currency, count(*) AS transactions,
    sum(quantity)::BIGINT AS units_sold, sum(revenue)::DECIMAL(30, 2) AS gross_revenue,
    count(*) FILTER (source_kafka_timestamp > event_time + INTERVAL 1 HOUR) AS late_transactions
FROM created_sales GROUP BY ALL
