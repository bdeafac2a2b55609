"""A curriculum data warehouse on Spark: staging, detail and mart layers and their reports."""
