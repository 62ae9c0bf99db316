"""Column expressions and their supporting Arrow helpers."""
