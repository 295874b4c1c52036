"""Operators that clean, score, search and pack large text and vector collections for model training."""
