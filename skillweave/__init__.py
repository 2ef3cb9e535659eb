"""Build, validate and query a unified catalogue of skills and capabilities on Apache Spark."""
