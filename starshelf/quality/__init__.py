"""Data quality checks and reconciliations for the warehouse."""
