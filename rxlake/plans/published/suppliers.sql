SELECT entity_id AS supplier_id, supplier.*
FROM {db}.master_extracts
WHERE entity = 'supplier'
    AND extract_date = (SELECT max(extract_date) FROM {db}.master_extracts WHERE entity = 'supplier')
