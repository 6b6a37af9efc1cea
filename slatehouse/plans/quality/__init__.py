"""Data quality checks for raw and published data."""
