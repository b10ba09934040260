"""Column expressions and small NumPy kernels that run on executors."""
