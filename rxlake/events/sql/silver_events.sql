-- The newest copies that are valid, of all domains.
SELECT * FROM parsed_records WHERE dedupe_rank = 1 AND is_valid
