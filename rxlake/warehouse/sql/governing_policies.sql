-- The one active policy that counts for each product and warehouse.
SELECT * FROM reorder_policies WHERE active
QUALIFY policy_id = max(policy_id) OVER (PARTITION BY product_id, warehouse_id)
