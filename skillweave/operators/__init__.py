"""Domain-agnostic DataFrame operators: ranking, joins, graph algorithms and data-quality checks."""
