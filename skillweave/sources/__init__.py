"""Readers for the catalogue's source files and tables. Schemas are never inferred."""
