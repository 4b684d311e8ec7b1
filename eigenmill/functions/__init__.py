"""Column expressions and numeric helpers that operators apply to NumPy blocks and aggregates."""
