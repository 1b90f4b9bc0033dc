"""Data quality checks, constraints and audits for the warehouse."""
