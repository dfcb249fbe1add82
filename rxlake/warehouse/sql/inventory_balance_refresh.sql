SELECT lot.*, earlier.product_id NOTNULL AS was_stored
FROM lot_balances lot
LEFT JOIN (SELECT DISTINCT product_id, warehouse_id, batch_number FROM mid_period_movements) earlier
    USING (product_id, warehouse_id, batch_number)
