"""Landing zone readers, and readers and writers for the warehouse, exports and databases."""
