"""Data quality checks on landed input: values, keys, deliveries and referential integrity."""
