"""Column expressions for text normalization, payload parsing, row keys, timestamps and HTTP fields."""
