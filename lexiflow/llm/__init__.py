"""Operators and queries that prepare text collections for language-model training."""
