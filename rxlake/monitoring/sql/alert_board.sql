SELECT replace(alert_id, 'gap:', 'bronze_silver_gap:') AS alert_id, source, severity, observed_value
FROM checked_alerts WHERE check_time = '2026-04-01' AND severity NOTNULL AND alert_id NOT LIKE 'quarantine:%'
UNION ALL
SELECT 'quarantine:' || domain, domain, if(count(*) >= 5, 'CRITICAL', 'WARNING'), count(*)
FROM checked_rows
WHERE check_time = '2026-04-01' AND layer = 'quarantine' AND stamp >= '2026-03-31'
    AND domain IN ('inventory', 'procurement', 'sales')
GROUP BY domain
