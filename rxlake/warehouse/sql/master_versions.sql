-- The versions of all three dimensions, without their surrogate keys.
SELECT entity, entity_id, product, supplier, warehouse, extract_date::TIMESTAMPTZ AS valid_from,
    lead(extract_date) OVER (PARTITION BY entity, entity_id ORDER BY extract_date)::TIMESTAMPTZ AS valid_to,
    valid_to ISNULL AS is_current
FROM extract_changes WHERE change <> 'unchanged' QUALIFY change <> 'removed'
