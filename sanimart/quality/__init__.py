"""Read-only data quality checks for the stored tables and feeds."""
