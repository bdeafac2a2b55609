"""Column expressions: JSON decoding, text and time helpers, and the curriculum's business rules."""
