"""Raw events to silver: parsing, validation, deduplication and quarantine."""
