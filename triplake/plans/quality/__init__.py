"""Data quality checks for typed trips, raw CSV files, and the row keys that loads rely on."""
