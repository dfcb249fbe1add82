SELECT * EXCEPT (valid_to, is_current) FROM {db}.dimensions_supplier WHERE is_current
