SELECT entity_id AS product_id, product.supplier_id, product.brand_name, product.generic_name, product.form_factor,
    product.hsn_code, valid_from, valid_to, is_current
FROM master_versions WHERE entity = 'product'
