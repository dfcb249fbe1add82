SELECT entity_id AS supplier_id, supplier.* FROM latest_extracts WHERE entity = 'supplier'
