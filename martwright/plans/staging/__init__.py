"""Ingestion of delivered CSV files into typed stage tables: landing, validation, loading and maintenance."""
