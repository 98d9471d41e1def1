"""Column expressions shared by the metrics."""
