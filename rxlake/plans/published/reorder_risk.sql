WITH policies AS (
    SELECT source_id AS policy_id, product_id, warehouse_id, reorder_point, reorder_quantity, lead_time_days,
        preferred_supplier_id
    FROM {db}.requests_policies WHERE active
    UNION ALL
    SELECT policy_id, product_id, warehouse_id, reorder_point, reorder_quantity, lead_time_days, preferred_supplier_id
    FROM {db}.reorder_policies WHERE active AND NOT EXISTS (SELECT 1 FROM {db}.requests_policies)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY policy_id DESC) AS place FROM policies
), graded AS (
    SELECT *, CASE WHEN current_quantity <= 0 THEN 1 WHEN current_quantity < reorder_point THEN 2
                   WHEN current_quantity < 1.25 * reorder_point THEN 3 ELSE 4 END AS risk_rank
    FROM {db}.balances_lots JOIN ranked USING (product_id, warehouse_id) WHERE place = 1
)
SELECT product_id, warehouse_id, batch_number, expiry_date, current_quantity, reorder_point, reorder_quantity,
    lead_time_days, preferred_supplier_id, current_quantity - reorder_point AS quantity_gap,
    elt(risk_rank, 'OUT_OF_STOCK', 'BELOW_THRESHOLD', 'APPROACHING_THRESHOLD', 'HEALTHY') AS risk_status, risk_rank,
    brand_name, generic_name, warehouse_name
FROM graded JOIN {db}.products USING (product_id) JOIN {db}.warehouses USING (warehouse_id)
ORDER BY risk_rank, brand_name NULLS LAST
