"""Batch jobs that modify a store: imports, builds, deployments and exports."""
