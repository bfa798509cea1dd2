"""Column expressions, plus helpers for the few that run NumPy on Arrow batches."""
