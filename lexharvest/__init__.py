"""Spark pipelines that turn agencies' web listings of regulations into a clean, queryable store."""

__version__ = "0.1.0"
