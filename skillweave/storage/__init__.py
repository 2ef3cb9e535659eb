"""Storage layer: published tables with atomic commits, and scratch tables."""
