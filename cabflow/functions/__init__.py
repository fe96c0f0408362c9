"""Column expressions and shared NumPy helpers for executor-side kernels."""
