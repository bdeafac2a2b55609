"""Generic DataFrame operators with no curriculum-specific logic. All of them tolerate key skew."""
