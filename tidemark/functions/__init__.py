"""Column expressions: surrogate keys, change hashes and time arithmetic."""
