"""Readers for stored tables, rating service documents, CSV files and databases."""
