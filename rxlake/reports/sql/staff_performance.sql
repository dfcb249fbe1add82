SELECT user_id, username, full_name, user_role, sold.*, adjusted.*, received.*, last_login
FROM staff_users u,
    (SELECT count(*) FILTER (status = 'completed') AS completed_sales,
         count(*) FILTER (status = 'returned') AS returns_processed,
         (sum(total_amount_payable) FILTER (status = 'completed'))::DECIMAL(22, 2) AS total_revenue
     FROM invoices WHERE user_id = u.user_id) sold,
    (SELECT count(*) AS stock_adjustments_made
     FROM audit_logs WHERE user_id = u.user_id AND action_name = 'INSERT' AND entity = 'stock_adjustments') adjusted,
    (SELECT count(DISTINCT grn_id) AS grns_received
     FROM (SELECT unnest(receipts, recursive := true) FROM purchase_orders) WHERE received_by = u.user_id) received
WHERE status = 'active'
