SELECT alert_date AS check_date, count(severity) AS total_alerts,
    count(*) FILTER (severity = 'CRITICAL') AS critical_alerts, count(*) FILTER (severity = 'WARNING') AS warning_alerts,
    coalesce(string_agg(DISTINCT domain, ',' ORDER BY domain) FILTER (severity NOTNULL), '') AS sources,
    coalesce(lower(min(severity)), 'healthy') AS health
FROM daily_alerts GROUP BY alert_date
