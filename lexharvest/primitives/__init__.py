"""Domain-agnostic DataFrame utilities for large and skewed tables."""
