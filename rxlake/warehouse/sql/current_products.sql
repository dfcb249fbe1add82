SELECT entity_id AS product_id, product.* FROM latest_extracts WHERE entity = 'product'
