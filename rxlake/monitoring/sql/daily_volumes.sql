-- The rows that arrived in the first three layers on every day from the first arrival to the last.
WITH days AS (
    SELECT unnest(generate_series(min(broker_time)::DATE, max(broker_time)::DATE, INTERVAL 1 DAY))::DATE AS sample_date
    FROM topic_records
)
SELECT domain, layer, sample_date, count(stamp) AS row_count
FROM (SELECT *, unnest((SELECT list(sample_date) FROM days)) AS sample_date FROM monitored_layers)
LEFT JOIN (SELECT *, stamp::DATE AS sample_date FROM layer_rows) USING (domain, layer, sample_date)
WHERE layer IN ('bronze', 'silver', 'quarantine') GROUP BY ALL
