"""A lakehouse for pharmacy inventory, from raw broker events to reports and alerts."""
