"""Standard reports, aggregates and extracts for dashboards and SQL users."""
