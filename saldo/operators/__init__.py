"""DataFrame transformations used by the marts and the report. None of them writes a table."""
