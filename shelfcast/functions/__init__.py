"""Column expressions for date parts, rounding, risk classes, field validation and metrics."""
