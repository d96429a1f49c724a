"""Data quality checks for missing, conflicting and double-counted feed data."""
