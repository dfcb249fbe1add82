SELECT entity_id AS warehouse_id, warehouse.* FROM latest_extracts WHERE entity = 'warehouse'
