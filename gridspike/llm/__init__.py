"""Operators that clean, deduplicate, tokenize and pack text for model training."""
