"""Read-only data quality checks for raw files and published trips."""
