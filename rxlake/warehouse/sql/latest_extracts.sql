SELECT * FROM master_extracts QUALIFY extract_date = max(extract_date) OVER (PARTITION BY entity)
