SELECT 'freshness:' || domain || ':' || layer AS alert_id, last_update, min(check_time) AS first_alert,
    max(check_time) AS last_alert, upper(arg_max(status, check_time)) AS severity,
    max(lag_seconds) AS longest_lag_seconds
FROM stage_freshness WHERE alert GROUP BY ALL
