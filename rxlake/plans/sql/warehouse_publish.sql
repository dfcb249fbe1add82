SELECT 'dim_product_current' AS view_name, count(*) AS row_count FROM current_products
UNION ALL SELECT 'dim_supplier_current', count(*) FROM current_suppliers
UNION ALL SELECT 'dim_warehouse_current', count(*) FROM current_warehouses
UNION ALL SELECT 'inventory_balance', count(*) FROM inventory_balance
UNION ALL SELECT 'inventory_snapshot', count(*) FROM inventory_snapshot
UNION ALL SELECT 'reorder_risk', count(*) FROM reorder_risk
UNION ALL SELECT 'purchase_order_status', count(*) FROM purchase_order_status
UNION ALL SELECT 'recent_stock_movements', count(*) FROM recent_stock_movements
UNION ALL SELECT 'po_lifecycle', count(*) FROM po_lifecycle
UNION ALL SELECT 'supplier_performance', count(*) FROM supplier_performance
UNION ALL SELECT 'po_aging', count(*) FROM po_aging
UNION ALL SELECT 'revenue_summary', count(*) FROM revenue_summary
UNION ALL SELECT 'sales_velocity', count(*) FROM sales_velocity
UNION ALL SELECT 'returns_analysis', count(*) FROM returns_analysis
UNION ALL SELECT 'segment_revenue', count(*) FROM segment_revenue
UNION ALL SELECT 'prescription_fill_rate', count(*) FROM prescription_fill_rate
UNION ALL SELECT 'controlled_substance_register', count(*) FROM controlled_substance_register
UNION ALL SELECT 'prescription_violations', count(*) FROM prescription_violations
UNION ALL SELECT 'doctor_prescribing_patterns', count(*) FROM doctor_prescribing_patterns
UNION ALL SELECT 'supplier_license_expiry', count(*) FROM supplier_license_expiry
UNION ALL SELECT 'supplier_directory', count(*) FROM supplier_directory
UNION ALL SELECT 'supplier_scorecard', count(*) FROM supplier_scorecard
UNION ALL SELECT 'accounts_payable', count(*) FROM accounts_payable
UNION ALL SELECT 'payment_method_breakdown', count(*) FROM payment_method_breakdown
UNION ALL SELECT 'daily_collections', count(*) FROM daily_collections
UNION ALL SELECT 'customer_summary', count(*) FROM customer_summary
UNION ALL SELECT 'audit_activity', count(*) FROM audit_activity
UNION ALL SELECT 'recalled_product_sales', count(*) FROM recalled_product_sales
UNION ALL SELECT 'staff_performance', count(*) FROM staff_performance
UNION ALL SELECT 'inactive_user_accounts', count(*) FROM inactive_user_accounts
