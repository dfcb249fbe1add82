WITH sold AS (
    SELECT user_id, count_if(status = 'completed') AS completed, count_if(status = 'returned') AS returned,
        sum(total_amount_payable) FILTER (WHERE status = 'completed') AS total_revenue
    FROM {db}.invoices GROUP BY ALL
), adjusted AS (
    SELECT user_id, count(*) AS adjustments
    FROM {db}.audit_logs WHERE action_name = 'INSERT' AND entity = 'stock_adjustments' GROUP BY ALL
), received AS (
    SELECT received_by AS user_id, count(DISTINCT grn_id) AS notes
    FROM {db}.purchase_orders LATERAL VIEW inline(receipts) receipt GROUP BY ALL
)
SELECT user_id, username, full_name, user_role, coalesce(completed, 0) AS completed_sales,
    coalesce(returned, 0) AS returns_processed, total_revenue, coalesce(adjustments, 0) AS stock_adjustments_made,
    coalesce(notes, 0) AS grns_received, last_login
FROM {db}.staff_users
LEFT JOIN sold USING (user_id) LEFT JOIN adjusted USING (user_id) LEFT JOIN received USING (user_id)
WHERE status = 'active'
