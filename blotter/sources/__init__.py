"""Data sources and sinks: HTTP endpoints, JSON and CSV files, the table store and scratch storage."""
