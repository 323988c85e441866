"""Data quality checks for rows that the report would silently drop, duplicate or mislabel."""
