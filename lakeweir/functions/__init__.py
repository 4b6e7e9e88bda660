"""Column expressions for object keys, timestamps, strings and spreadsheet cells."""
