-- Every alert on every day; its severity is null unless it fires.
SELECT 'volume:' || domain || ':' || layer AS alert_id, domain, sample_date AS alert_date, severity, row_count
FROM volume_anomaly
UNION ALL
SELECT 'quarantine:' || domain, domain, sample_date,
    CASE WHEN row_count >= 5 THEN 'CRITICAL' WHEN row_count >= 1 THEN 'WARNING' END, row_count
FROM daily_volumes WHERE layer = 'quarantine'
