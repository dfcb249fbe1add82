SELECT domain, n['bronze'] - n['silver'] AS bronze_silver_gap, n['silver'] - n['staging'] AS silver_staging_gap,
    n['staging'] - n['fact'] AS staging_fact_gap, n['fact'] - n['snapshot'] AS fact_snapshot_gap,
    CASE WHEN n['silver'] = 0 AND n['bronze'] >= 5 THEN 'CRITICAL' WHEN bronze_silver_gap > 0 THEN 'WARNING' END
        AS gap_severity,
    n['quarantine'] AS quarantine_rows,
    CASE WHEN quarantine_rows >= 5 THEN 'CRITICAL' WHEN quarantine_rows >= 1 THEN 'WARNING' END AS quarantine_severity
FROM (SELECT domain, map(list(layer), list(row_count)) AS n FROM layer_status GROUP BY domain)
