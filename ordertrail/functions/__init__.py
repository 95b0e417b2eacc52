"""Column expressions for business rules and type conversions shared across jobs."""
