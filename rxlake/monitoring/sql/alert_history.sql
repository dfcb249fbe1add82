SELECT alert_id, alert_date, if(today ISNULL, 'RESOLVED', 'ACTIVE') AS status, coalesce(today, yesterday) AS severity,
    if(today ISNULL, rows_yesterday, row_count) AS observed_value
FROM (
    SELECT alert_id, alert_date, row_count, severity AS today, lag(severity) OVER days AS yesterday,
        lag(row_count) OVER days AS rows_yesterday
    FROM daily_alerts WINDOW days AS (PARTITION BY alert_id ORDER BY alert_date))
WHERE today IS DISTINCT FROM yesterday OR (today NOTNULL AND row_count <> rows_yesterday)
