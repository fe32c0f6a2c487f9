"""Column expressions, plus a NumPy kernel for the recurrence that Spark SQL cannot express."""
