"""Column expressions for the retail domain."""
