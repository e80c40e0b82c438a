"""Column expressions: text normalization, time formatting, CSV and Avro helpers."""
