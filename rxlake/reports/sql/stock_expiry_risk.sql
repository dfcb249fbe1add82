WITH demand AS (
    SELECT product_id, warehouse_id, sum(quantity)::BIGINT AS units FROM silver_events
    WHERE event_type = 'SALE_CREATED' AND event_date BETWEEN '2026-03-02' AND '2026-03-31' GROUP BY ALL
), lots AS (
    SELECT *, greatest(expiry_date - DATE '2026-04-01' + 1, 0)::INT AS selling_days, coalesce(units, 0) AS units_30d
    FROM lot_balances LEFT JOIN demand USING (product_id, warehouse_id)
    WHERE current_quantity > 0 AND expiry_date NOTNULL
), sold AS (
    -- Each step takes the units sold so far and a lot's demand and stock, and gives the units sold after it.
    SELECT *, list_reduce(
        list_prepend([0::BIGINT], list([units_30d * selling_days // 30, current_quantity]) OVER in_order),
        lambda so_far, lot: [so_far[1] + greatest(0, least(lot[1] - so_far[1], lot[2]))])[1] AS sold_so_far
    FROM lots WINDOW in_order AS (PARTITION BY product_id, warehouse_id ORDER BY expiry_date, batch_number)
)
SELECT product_id, warehouse_id, batch_number, expiry_date, current_quantity, selling_days, units_30d,
    sold_so_far - lag(sold_so_far, 1, 0) OVER (PARTITION BY product_id, warehouse_id ORDER BY expiry_date, batch_number)
        AS expected_sold,
    current_quantity - expected_sold AS units_at_risk, (units_at_risk * mrp_per_unit)::DECIMAL(30, 2) AS value_at_risk
FROM sold LEFT JOIN current_products USING (product_id)
