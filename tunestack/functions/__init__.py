"""Scalar column expressions: calendar parts, event identity and typing."""
