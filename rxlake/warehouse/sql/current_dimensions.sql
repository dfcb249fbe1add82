SELECT entity, entity_id,
    coalesce(product.brand_name, supplier.supplier_name, warehouse.warehouse_name) AS display_name,
    coalesce(product.generic_name, supplier.gstin, warehouse.temperature_range) AS detail, valid_from
FROM master_versions WHERE is_current
