"""Machine learning models trained on the warehouse's data."""
