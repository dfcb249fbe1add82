-- The silver events of all domains that become facts.
SELECT * FROM silver_events
WHERE domain <> 'inventory' OR (
    product_id IN (SELECT product_id FROM current_products)
    AND warehouse_id IN (SELECT warehouse_id FROM current_warehouses))
