"""Reusable DataFrame transformations that handle data skew across stations."""
