WITH firing AS (
    SELECT * FROM checked_alerts WHERE severity NOTNULL
), earlier AS (
    SELECT * REPLACE (check_time + INTERVAL 1 DAY AS check_time) FROM firing
)
SELECT check_time, alert_id, if(f.severity NOTNULL, 'ACTIVE', 'RESOLVED') AS status,
    coalesce(f.severity, e.severity) AS severity, coalesce(f.observed_value, e.observed_value) AS observed_value,
    (f.severity = e.severity AND f.observed_value = e.observed_value) IS NOT TRUE AS logged,
    coalesce(lower(min(f.severity) OVER (PARTITION BY check_time)), 'healthy') AS health
FROM firing f FULL JOIN earlier e USING (check_time, alert_id)
WHERE check_time <= '2026-04-01'
