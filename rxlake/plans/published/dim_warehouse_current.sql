SELECT * EXCEPT (valid_to, is_current) FROM {db}.dimensions_warehouse WHERE is_current
