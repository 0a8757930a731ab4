"""Reusable DataFrame operators: dense keys, key merges, ranking, graph and similarity, quality checks."""
