-- The sales facts with product and warehouse details.
SELECT sales_facts.*, event_type = 'SALE_CREATED' AS sold, brand_name, generic_name, form_factor, hsn_code, warehouse_name
FROM sales_facts LEFT JOIN current_products USING (product_id) LEFT JOIN current_warehouses USING (warehouse_id)
