WITH checks AS (
    SELECT *, CASE layer WHEN 'bronze' THEN 600 WHEN 'fact' THEN 3600 ELSE 1800 END AS expected,
        unnest(generate_series(TIMESTAMPTZ '2025-10-01', TIMESTAMPTZ '2026-04-01', INTERVAL 1 HOUR)) AS check_time
    FROM monitored_layers WHERE layer NOT IN ('quarantine', 'snapshot')
)
SELECT check_time, c.domain, replace(c.layer, 'fact', 'warehouse') AS layer, stamp AS last_update,
    ((epoch_us(check_time) - epoch_us(stamp)) * 0.000001)::DECIMAL(18, 6) AS lag_seconds,
    CASE WHEN stamp ISNULL THEN 'idle' WHEN lag_seconds > 5 * expected THEN 'critical'
         WHEN lag_seconds > 2 * expected THEN 'warning' ELSE 'healthy' END AS status,
    status IN ('warning', 'critical') AND c.layer <> 'staging' AND (c.layer <> 'fact' OR c.domain = 'inventory') AS alert
FROM checks c ASOF LEFT JOIN layer_rows r ON r.domain = c.domain AND r.layer = c.layer AND stamp <= check_time
