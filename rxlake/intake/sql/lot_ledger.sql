SELECT product_id, warehouse_id, batch_number, last(stock ORDER BY turn) AS quantity_on_hand,
    first(expiry_date ORDER BY turn) FILTER (route = 'stock_received') AS expiry_date,
    max(received_at) FILTER (outcome = 'accepted' AND route = 'stock_received') AS last_received_at,
    count(*) FILTER (outcome = 'accepted') AS accepted_requests,
    count(*) FILTER (outcome NOT IN ('accepted', 'replayed')) AS refused_requests
FROM ledger_entries GROUP BY product_id, warehouse_id, batch_number HAVING quantity_on_hand NOTNULL
