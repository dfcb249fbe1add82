SELECT entity_id AS warehouse_id, warehouse.warehouse_name, warehouse.temperature_range, valid_from, valid_to, is_current
FROM master_versions WHERE entity = 'warehouse'
