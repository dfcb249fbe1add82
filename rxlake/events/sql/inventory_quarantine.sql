SELECT source_partition, source_offset, dedupe_rank, event_id, event_type, quarantine_reasons, raw_event
FROM quarantined_records WHERE domain = 'inventory'
