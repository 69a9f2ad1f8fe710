"""Data quality checks on incoming batches and post-load audits of the store."""
