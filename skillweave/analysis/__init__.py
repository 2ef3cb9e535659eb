"""Analytical queries over the serving tables for curators and applications."""
