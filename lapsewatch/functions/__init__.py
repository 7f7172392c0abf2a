"""Column expressions shared by the operators, and two small NumPy kernels."""
