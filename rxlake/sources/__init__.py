"""Connectors for external systems: Parquet folders, the event broker and relational databases."""
