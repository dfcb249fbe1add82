WITH checked AS (
    SELECT 'stored' AS source, * FROM reorder_policies
    UNION ALL BY NAME
    SELECT 'requested' AS source, route = 'policy_create' AS active, *
    FROM operator_requests WHERE route IN ('policy_create', 'policy_update')
), findings(source, check_name) AS (
    SELECT source, 'negative_reorder_point' FROM checked WHERE reorder_point < 0
    UNION ALL SELECT source, 'non_positive_reorder_quantity' FROM checked WHERE reorder_quantity < 1
    UNION ALL SELECT source, 'non_positive_lead_time' FROM checked WHERE lead_time_days < 1
    UNION ALL SELECT source, 'several_active_per_pair' FROM checked WHERE active AND product_id || warehouse_id NOTNULL
        GROUP BY source, product_id, warehouse_id HAVING count(*) > 1
), checks AS (
    SELECT source, unnest(
        ['negative_reorder_point', 'non_positive_reorder_quantity', 'non_positive_lead_time', 'several_active_per_pair']
    ) AS check_name
    FROM (VALUES ('stored'), ('requested')) sources(source)
)
SELECT source, check_name, count(findings.source) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN findings USING (source, check_name) GROUP BY source, check_name
