"""Reusable query plan patterns that handle data skew and tolerate executor loss."""
