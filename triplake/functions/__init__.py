"""Column expressions for money, local timestamps, row keys, file names, CSV validation and JSON."""
