"""Data quality checks for issues that would make the marts or the report incorrect."""
