WITH months AS (
    SELECT domain,
        unnest(generate_series(date_trunc('month', min(event_date)), max(event_date), INTERVAL 1 MONTH))::DATE AS month_start
    FROM silver_events GROUP BY domain
)
SELECT domain, month_start, (month_start + INTERVAL 1 MONTH)::DATE AS month_end,
    (SELECT count(*) FROM silver_events e
     WHERE e.domain = months.domain AND date_trunc('month', event_date) = month_start) AS staged_rows,
    (SELECT count(*) FROM loaded_events e
     WHERE e.domain = months.domain AND date_trunc('month', event_date) = month_start) AS fact_rows
FROM months
