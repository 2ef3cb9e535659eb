"""DataFrame plans for the catalogue: source cleaning, merging, version diffs and data quality checks."""
