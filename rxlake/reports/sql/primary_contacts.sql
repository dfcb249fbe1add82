SELECT * FROM (SELECT supplier_id, unnest(contacts, recursive := true) FROM current_suppliers) WHERE is_primary
