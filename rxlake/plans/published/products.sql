SELECT entity_id AS product_id, product.*
FROM {db}.master_extracts
WHERE entity = 'product'
    AND extract_date = (SELECT max(extract_date) FROM {db}.master_extracts WHERE entity = 'product')
