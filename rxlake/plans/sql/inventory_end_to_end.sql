SELECT 1 AS step_no, 'bronze' AS step, count(*) AS row_count FROM inventory_bronze_ingest
UNION ALL SELECT 2, 'silver', count(*) FROM inventory_silver
UNION ALL SELECT 3, 'quarantine', count(*) FROM inventory_quarantine
UNION ALL SELECT 4, 'staging', count(*) FROM inventory_silver
UNION ALL SELECT 5, 'dimensions', count(*) FROM latest_extracts
UNION ALL SELECT 6, 'facts', count(*) FROM inventory_facts
UNION ALL SELECT 7, 'snapshot', count(*) FROM inventory_snapshot
UNION ALL SELECT 8, 'failed_checks', failed_checks FROM quality_gate WHERE domain = 'inventory'
UNION ALL SELECT 9, 'balance', count(*) FROM lot_balances
UNION ALL SELECT 10, 'drafts', count(*) FROM reorder_check
