SELECT entity_id AS warehouse_id, warehouse.*
FROM {db}.master_extracts
WHERE entity = 'warehouse'
    AND extract_date = (SELECT max(extract_date) FROM {db}.master_extracts WHERE entity = 'warehouse')
