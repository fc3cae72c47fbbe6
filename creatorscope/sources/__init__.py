"""Readers for stored tables, collected JSON response logs and CSV files."""
