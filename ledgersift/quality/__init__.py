"""The rule registry, data quality checks for raw snapshots and the quarantine table."""
