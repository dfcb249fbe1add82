-- Each id of each extract and of the one before it, with what became of the id.
WITH dates AS (
    SELECT *, lead(extract_date) OVER (PARTITION BY entity ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT entity, extract_date FROM master_extracts)
), present AS (
    SELECT *, list_transform(CASE entity
        WHEN 'product' THEN
            [product.supplier_id, product.brand_name, product.generic_name, product.form_factor, product.hsn_code]
        WHEN 'supplier' THEN [supplier.supplier_name, supplier.gstin]
        WHEN 'warehouse' THEN [warehouse.warehouse_name, warehouse.temperature_range]
    END, lambda value: coalesce(value, '')) AS tracked
    FROM master_extracts
), previous AS (
    SELECT entity, entity_id, next_date AS extract_date, tracked AS tracked_before
    FROM present JOIN dates USING (entity, extract_date) WHERE next_date NOTNULL
)
SELECT entity, entity_id, extract_date, product, supplier, warehouse,
    CASE WHEN tracked_before ISNULL THEN 'new' WHEN tracked ISNULL THEN 'removed'
         WHEN tracked <> tracked_before THEN 'changed' ELSE 'unchanged' END AS change
FROM present FULL JOIN previous USING (entity, entity_id, extract_date)
