-- Every rule at each midnight check; its severity is null unless it fires.
WITH aged AS (
    SELECT *, (epoch_us(check_time) - epoch_us(stamp) - 1) // 86400000000 AS age FROM checked_rows
), layers AS (
    SELECT check_time, domain, layer, count(*) AS n, epoch_us(check_time) - epoch_us(max(stamp)) AS lag,
        count(*) FILTER (age = 0) AS last_day, count(*) FILTER (age BETWEEN 1 AND 6) AS before,
        least(6, max(max(age) FILTER (layer = 'bronze')) OVER (PARTITION BY check_time)) AS days,
        bool_or(layer = 'silver') OVER (PARTITION BY check_time, domain) AS any_silver,
        1000000::BIGINT * CASE layer WHEN 'bronze' THEN 600 WHEN 'silver' THEN 1800 WHEN 'warehouse' THEN 3600 END AS due
    FROM aged GROUP BY check_time, domain, layer
    QUALIFY domain IN ('inventory', 'procurement', 'sales')
), licences AS (
    SELECT check_time, license_expiry_date - check_time::DATE AS days_left,
        CASE WHEN days_left < 0 THEN 'expired' WHEN days_left <= 30 THEN 'critical' ELSE 'warning' END AS state
    FROM checked_extracts WHERE entity = 'supplier' AND status = 'active' AND days_left <= 90
)
SELECT check_time, 'freshness:' || domain || ':' || layer AS alert_id, domain AS source,
    CASE WHEN lag > 5 * due THEN 'CRITICAL' WHEN lag > 2 * due THEN 'WARNING' END AS severity,
    lag // 1000000 AS observed_value
FROM layers
UNION ALL
SELECT check_time, 'volume:' || domain || ':' || layer, domain,
    CASE WHEN 5 * last_day * days <= before THEN 'CRITICAL' WHEN 2 * last_day * days <= before THEN 'WARNING' END, last_day
FROM layers WHERE layer IN ('bronze', 'silver') AND days >= 3 AND before > 0
UNION ALL
SELECT check_time, 'quarantine:' || domain, domain, if(n >= 5, 'CRITICAL', 'WARNING'), n
FROM layers WHERE layer = 'quarantine'
UNION ALL
SELECT check_time, 'gap:' || domain, domain, if(n >= 5 AND NOT any_silver, 'CRITICAL', 'WARNING'), n
FROM layers WHERE layer = 'quarantine'
UNION ALL
SELECT check_time, 'compliance:supplier_license_' || state, 'compliance', if(state = 'warning', 'WARNING', 'CRITICAL'),
    count(*)
FROM licences GROUP BY check_time, state QUALIFY row_number() OVER (PARTITION BY check_time ORDER BY min(days_left)) = 1
UNION ALL
SELECT check_time, 'compliance:controlled_substance_no_prescription', 'compliance', 'CRITICAL', count(*)
FROM (SELECT sale_timestamp, unnest(line_items).product_id AS entity_id
      FROM invoices WHERE status = 'completed' AND prescription_id ISNULL)
JOIN checked_extracts USING (entity_id)
WHERE entity = 'product' AND drug_schedule IN ('Schedule H1', 'Schedule X', 'NDPS') AND sale_timestamp < check_time
GROUP BY check_time
