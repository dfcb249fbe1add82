SELECT * EXCEPT (valid_to, is_current) FROM {db}.dimensions_product WHERE is_current
