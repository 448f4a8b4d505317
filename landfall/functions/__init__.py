"""Column expressions, row helpers and the per-value payload codec."""
