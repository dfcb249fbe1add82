SELECT entity_id AS supplier_id, supplier.supplier_name, supplier.gstin, valid_from, valid_to, is_current
FROM master_versions WHERE entity = 'supplier'
