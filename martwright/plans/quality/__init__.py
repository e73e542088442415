"""Data quality checks for the stage and mart layers: key constraints, profiling, late data and reconciliation."""
