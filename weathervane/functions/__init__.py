"""Column expressions and small helpers: period keys, report text, the exact two-way split."""
