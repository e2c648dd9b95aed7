"""Read-only data quality checks for a warehouse and its source. Each returns its findings."""
