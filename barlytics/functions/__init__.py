"""Column expressions and per-group numeric kernels."""
